"""A linear-chain conditional random field over concatenated sequences."""

from typing import NamedTuple

import numpy as np

_LANE_LENGTH = 256


class Features(NamedTuple):
    """Binary features of ``count`` items: feature ``slots[i]`` is present in item ``items[i]``."""

    items: np.ndarray
    slots: np.ndarray
    count: int


class LinearChainCRF(NamedTuple):
    """A CRF parameterised by ``weights[label, slot]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, features: Features, items: np.ndarray, first: np.ndarray
    ) -> np.ndarray:
        """Compute marginals for each label (rows) and position (columns) using forward-backward.

        Position i holds the item ``items[i]``, and begins a new sequence if ``first[i]``.
        """
        forward, emissions, backward = self._messages(features, items, first)
        joint = forward * emissions * backward
        return joint / joint.sum(axis=0)

    def _messages(
        self, features: Features, items: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active_weights = (row[features.slots] for row in self.weights)
        scores = np.stack(
            [np.bincount(features.items, row, features.count) for row in active_weights]
        )
        emissions = (
            np.exp(scores - scores.max(axis=0)).astype(np.float32).take(items, axis=1)
        )
        transition_matrix = np.exp(self.transitions).astype(np.float32)
        last = np.roll(first, -1)
        backward = _forward_messages(
            emissions[:, ::-1], last[::-1], transition_matrix.T
        )[:, ::-1]
        return (
            _forward_messages(emissions, first, transition_matrix),
            emissions,
            backward,
        )


def fit_crf(
    features: Features,
    items: np.ndarray,
    first: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    importance: np.ndarray | float = 1.0,
    l2_penalty: float = 1.0,
    steps: int = 60,
    rate: float = 0.15,
) -> LinearChainCRF:
    """Maximise the L2-penalised conditional likelihood of labelled sequences using Adam.

    ``shape`` is the number of labels and of feature slots. ``importance`` gives the sample weight
    of each position, and must be constant within a sequence.
    """
    n_labels = shape[0]
    used_slots, slots = np.unique(features.slots, return_inverse=True)
    features = features._replace(slots=slots)
    one_hot = (np.arange(n_labels)[:, None] == labels).astype(np.float32)
    pair_weights = (importance * ~first)[1:].astype(np.float32)
    observed_pairs = (one_hot[:, :-1] * pair_weights) @ one_hot[:, 1:].T

    def compute_gradient(model: LinearChainCRF) -> np.ndarray:
        forward, emissions, backward = model._messages(features, items, first)
        alpha = forward * emissions
        transition_matrix = np.exp(model.transitions).astype(np.float32)
        prefix = alpha[:, :-1]
        suffix = (emissions * backward)[:, 1:]
        normalisers = ((transition_matrix.T @ prefix) * suffix).sum(axis=0)
        expected_pairs = transition_matrix * (
            (prefix * (pair_weights / normalisers)) @ suffix.T
        )
        joint = alpha * backward
        residuals = (one_hot - joint / joint.sum(axis=0)) * importance
        item_grads = [np.bincount(items, row, features.count) for row in residuals]
        slot_grads = [
            np.bincount(slots, row[features.items], len(used_slots))
            for row in item_grads
        ]
        return np.hstack([slot_grads, observed_pairs - expected_pairs])

    params = np.zeros((n_labels, len(used_slots) + n_labels))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = (
            compute_gradient(LinearChainCRF(*np.hsplit(params, [len(used_slots)])))
            - l2_penalty * params
        )
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - 0.99**step))
        # Adding the penalty's curvature keeps rare features from taking full steps on no evidence.
        params += rate * first_moment / (1 - 0.8**step) / (grad_rms + l2_penalty)
    weights = np.zeros(shape, np.float32)
    weights[:, used_slots] = params[:, : len(used_slots)]
    return LinearChainCRF(weights, params[:, len(used_slots) :])


def _forward_messages(
    emissions: np.ndarray, first: np.ndarray, transition_matrix: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message into each position.

    Positions are split into fixed-length chunks (lanes) for vectorised processing, regardless of
    sequence length. Each lane starts from the preceding lane's final state in the previous pass,
    until those states converge. The influence of the initial state decays quickly, so two passes
    are nearly always enough.
    """
    n_labels, length = emissions.shape
    n_lanes = length // _LANE_LENGTH + 1
    padding = n_lanes * _LANE_LENGTH - length
    emissions = np.pad(emissions, [(0, 0), (0, padding)], constant_values=1)
    emissions = (
        emissions.reshape(n_labels, n_lanes, _LANE_LENGTH).transpose(2, 0, 1).copy()
    )
    first = (
        np.pad(first, (0, padding), constant_values=True)
        .reshape(n_lanes, _LANE_LENGTH)
        .T.copy()
    )
    messages = np.empty_like(emissions)
    incoming = np.full((n_labels, n_lanes), 1 / n_labels, np.float32)
    for _ in range(n_lanes):
        state = incoming.copy()
        for offset in range(min(length, _LANE_LENGTH)):
            state[:, first[offset]] = 1 / n_labels
            messages[offset] = state
            state = transition_matrix.T @ (state * emissions[offset])
            state /= state.sum(axis=0)
        if np.allclose(state[:, :-1], incoming[:, 1:], rtol=1e-5, atol=0):
            break
        incoming[:, 1:] = state[:, :-1]
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
