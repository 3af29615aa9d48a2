"""Test CRF forward-backward against brute force, and training on sequences with a known pattern."""

from itertools import pairwise, product

import numpy as np
import pytest

from swellframe.llm import crf
from swellframe.llm.batches import is_first_in_group, sizes_to_offsets
from swellframe.llm.crf import LinearChainCRF, Features, fit_crf


def make_one_hot_features(num_features):
    return Features(np.arange(num_features), np.arange(num_features), num_features)


@pytest.mark.parametrize("lane_length", [2, 3, 256])
def test_marginals_match_brute_force(monkeypatch, lane_length):
    monkeypatch.setattr(crf, "_LANE_LENGTH", lane_length)
    rng = np.random.default_rng(1)
    model = LinearChainCRF(rng.normal(size=(3, 5)), 2 * rng.normal(size=(3, 3)))
    offsets = sizes_to_offsets([7, 1, 0, 4, 6])
    items = rng.integers(5, size=offsets[-1])
    expected = np.zeros((3, len(items)))
    for start, end in pairwise(offsets):
        for labels in map(list, product(range(3), repeat=end - start)):
            score = model.weights[labels, items[start:end]].sum()
            score += model.transitions[labels[:-1], labels[1:]].sum()
            expected[labels, range(start, end)] += np.exp(score)
    actual = model.marginals(
        make_one_hot_features(5), items, is_first_in_group(offsets)
    )
    np.testing.assert_allclose(actual, expected / expected.sum(axis=0), atol=1e-5)


def test_evidence_propagates_across_many_lanes():
    model = LinearChainCRF(
        np.array([[0.0, 9.0], [0.0, 0.0]]), np.array([[0.0, -15.0], [-15.0, 0.0]])
    )
    items = (np.arange(3_000) == 2_999).astype(int)
    assert (
        model.marginals(make_one_hot_features(2), items, np.arange(3_000) == 0)[0, 0]
        > 0.99
    )


def test_fit_learns_transitions():
    labels = np.arange(400) % 2
    is_first = np.arange(400) % 10 == 0
    model = fit_crf(
        make_one_hot_features(2), is_first.astype(int), is_first, labels, shape=(2, 2)
    )
    marginals = model.marginals(
        make_one_hot_features(2), is_first.astype(int), is_first
    )
    assert (marginals.argmax(axis=0) == labels).all()
