"""Test the generic operators against brute-force results on data with a skewed key."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swellframe.operators import frames, quantiles, ranking, sampling, series
from tests.tables import create_df, from_epoch_seconds, collect_sorted_tuples, values


def generate_skewed_data(seed, count, draw):
    """Return ``count`` skewed key-value pairs plus a single-row key, and the values by key."""
    rng = Random(seed)
    pairs = [(rng.choice((1, 1, 1, 1, 2, 3)), draw(rng)) for _ in range(count)]
    pairs.append((4, draw(rng)))
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return pairs, dict(sorted(groups.items()))


def test_top_n_per_key(spark):
    pairs, groups = generate_skewed_data(1, 300, lambda rng: rng.randrange(1_000))
    df = create_df(spark, "key int, value int", pairs).repartition(3)
    assert collect_sorted_tuples(
        ranking.top_n_per_key(df, ["key"], ["value"], 3, "place")
    ) == [
        (key, value, position)
        for key, group in groups.items()
        for position, value in enumerate(sorted(group)[:3], start=1)
    ]


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "key int, id int, value double",
        [(1, 2, 5.0), (1, 1, None), (1, 1, None)],
    )
    assert collect_sorted_tuples(ranking.first_per_key(df, ["key"], ["id"])) == [
        (1, 1, None)
    ]


@pytest.mark.parametrize("numbering", [F.row_number, F.rank])
def test_number_in_blocks_matches_full_sort(spark, numbering):
    pairs, groups = generate_skewed_data(2, 400, lambda rng: rng.randrange(-100, 100))
    df = create_df(spark, "key int, value int", pairs)
    block = F.floor(F.col("value") / 7)
    numbered = ranking.number_in_blocks(df, "n", block, ["value"], ["key"], numbering)
    assert collect_sorted_tuples(numbered) == [
        (
            key,
            value,
            position if numbering is F.row_number else sorted(group).index(value) + 1,
        )
        for key, group in groups.items()
        for position, value in enumerate(sorted(group), start=1)
    ]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.gauss(0, 1),
        lambda rng: rng.choice((0.0, -0.0, 1.5, 1e-300, -1e300)),
        lambda rng: 1_000 + rng.random() / 1e6,
    ],
    ids=["spread", "repeated", "narrow"],
)
def test_exact_quantiles_match_numpy(spark, draw):
    pairs, groups = generate_skewed_data(4, 500, draw)
    df = create_df(spark, "key int, value double", [*pairs, (1, None), (5, None)])
    probabilities = {"least": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "most": 1}
    assert collect_sorted_tuples(
        quantiles.exact_quantiles(df, ["key"], "value", probabilities)
    ) == [
        pytest.approx(
            (key, *np.quantile(group, list(probabilities.values()))), rel=1e-14
        )
        for key, group in groups.items()
    ]


@pytest.mark.parametrize("block_seconds", [1, 50, 10_000])
def test_with_lag_across_block_boundaries(spark, block_seconds):
    pairs, groups = generate_skewed_data(
        5, 200, lambda rng: rng.randrange(-2_000, 2_000)
    )

    def get_height(epoch_s):
        return None if epoch_s is None or epoch_s % 5 == 0 else epoch_s

    rows = [
        (key, from_epoch_seconds(epoch_s), get_height(epoch_s))
        for key, epoch_s in set(pairs)
    ]
    readings = create_df(spark, "key int, at timestamp, height int", rows)
    lagged = series.with_lag(readings, ["key"], "at", "height", "before", block_seconds)
    assert collect_sorted_tuples(lagged) == [
        (
            key,
            from_epoch_seconds(epoch_s),
            get_height(epoch_s),
            get_height(prev_epoch_s),
        )
        for key, group in groups.items()
        for prev_epoch_s, epoch_s in pairwise([None, *sorted(set(group))])
    ]


@pytest.mark.parametrize(
    ("max_gap", "block_seconds"), [(0, 20), (9, 20), (30, 7), (5, 10_000)]
)
def test_merge_spans_across_block_boundaries(spark, max_gap, block_seconds):
    def generate_span(rng):
        start = rng.randrange(-1_500, 1_500)
        return start, start + rng.choice((0, 0, 5, 70))

    pairs, groups = generate_skewed_data(6, 150, generate_span)
    expected = []
    for key, group in groups.items():
        for start, end in sorted(group):
            if (
                expected
                and expected[-1][0] == key
                and start - expected[-1][2] <= max_gap
            ):
                expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
            else:
                expected.append([key, start, end, 1])

    rows = [
        (key, from_epoch_seconds(start), from_epoch_seconds(end), 1)
        for key, (start, end) in pairs
    ]
    spans = create_df(
        spark, "key int, start_utc timestamp, end_utc timestamp, n int", rows
    )
    merged = series.merge_spans(spans, ["key"], max_gap, {"n": F.sum}, block_seconds)
    assert collect_sorted_tuples(merged) == [
        (key, from_epoch_seconds(a), from_epoch_seconds(b), n)
        for key, a, b, n in expected
    ]


def test_find_gaps_with_per_key_interval(spark):
    def generate_epoch_seconds(rng):
        return rng.randrange(-99, 99) * rng.choice((7, 10))

    pairs, groups = generate_skewed_data(7, 900, generate_epoch_seconds)
    readings = create_df(
        spark,
        "key int, at timestamp",
        [(key, from_epoch_seconds(epoch_s)) for key, epoch_s in pairs],
    )
    assert collect_sorted_tuples(
        series.find_gaps(readings, ["key"], "at", "(key * 10)")
    ) == [
        (key, from_epoch_seconds(start), from_epoch_seconds(end), end - start)
        for key, group in groups.items()
        for start, end in pairwise(sorted(set(group)))
        if end - start > key * 10
    ]


@pytest.mark.parametrize(
    ("population", "fraction", "size"),
    [
        (0, 0.01, 0),
        (50, 0.01, 0),
        (150, 0.01, 2),
        (250, 0.01, 2),
        (40, 1, 40),
        (60_000, 0.3, 18_000),
    ],
)
def test_sample_has_exact_size(spark, population, fraction, size):
    duplicated = spark.range(population * 2).selectExpr("id DIV 2 AS id")
    sampled_ids = values(
        sampling.exact_sample(duplicated, "id", fraction, seed=1), "id"
    )
    assert len(sampled_ids) == len(set(sampled_ids)) == size


def test_sample_depends_on_seed_not_partitioning(spark):
    def sample_ids(df, seed):
        return values(sampling.exact_sample(df, "id", 0.1, seed), "id")

    df = spark.range(1_000)
    assert sample_ids(df, 1) == sample_ids(df.repartition(5), 1) != sample_ids(df, 2)
    with pytest.raises(ValueError, match="fraction"):
        sampling.exact_sample(df, "id", 1.5, 1)


def test_prefilter_keeps_every_possible_match(spark):
    large = create_df(spark, "key int, value int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    small = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert values(frames.prefilter_by_area(large, small, ["key"]), "value") == [1, 2, 4]
    assert frames.prefilter_by_area(large, small, ["key"], max_areas=1) is large


def test_union_and_conform_match_columns_by_name(spark):
    old = create_df(spark, "a int, sunsetUTCOffset int", [(1, -3)])
    new = create_df(spark, "b string, a int", [("x", 2)])
    unioned = frames.union_with_label({"old": old, "new": new}, "side")
    assert collect_sorted_tuples(unioned) == [
        ("new", 2, None, "x"),
        ("old", 1, -3, None),
    ]
    schema = StructType.fromDDL("number double, absent string")
    assert collect_sorted_tuples(
        frames.conform_to_schema(unioned, schema, {"a": "number"})
    ) == [(1.0, None), (2.0, None)]


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(3)
    with frames.cached(df):
        with frames.cached(df):
            assert df.count() == 3
        assert df.is_cached
    assert not df.is_cached
