"""Test the partition-based Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swellframe.llm import jaccard_join, tables, tiles
from swellframe.llm.components import connected_components
from swellframe.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from swellframe.llm.segments import Similarity
from swellframe.sources.scratch import materialize
from tests.llm.corpus import (
    apply_random_edits,
    create_df,
    generate_text,
    same,
    collect_sorted_tuples,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[i : i + width]) for i in starts)


def find_similar_pairs_brute_force(shingle_sets, percent):
    for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2):
        if x and 100 * len(x & y) >= percent * len(x | y):
            yield a, b, len(x & y), len(x | y)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_near_duplicates(seed):
    """Generate near-threshold variants of texts of many lengths, plus texts sharing a long passage."""
    rng, texts = random.Random(seed), []
    for size in [*range(1, 30), 45, 60, 90, 140, 300, 700]:
        base_words = words(size, size)
        texts += [
            apply_random_edits(base_words, rng.randrange(size // 25 + 2), rng)
            for _ in range(6)
        ]
        texts += [
            " ".join(base_words[: size - num_dropped])
            for num_dropped in (1, size // 6, size // 5)
        ]
    return texts + [
        f"{generate_text(0, 60)} {generate_text(-n, n % 15)}" for n in range(1, 60)
    ]


@pytest.mark.parametrize("similarity", [Similarity(5, 80), Similarity(1, 60)])
def test_similar_pairs_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.percent)
    canonical_ids = {}
    for doc_id, text in enumerate(texts):
        canonical_ids.setdefault(shingles(text, similarity.width), doc_id)
    members_df, pairs_df = find_similar_pairs(
        create_df(spark, enumerate(texts)), similarity=similarity
    )

    expected = list(
        find_similar_pairs_brute_force(
            {n: s for s, n in canonical_ids.items()}, similarity.percent
        )
    )
    assert len(expected) > 500
    same(collect_sorted_tuples(pairs_df), expected)
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    same(
        collect_sorted_tuples(members_df),
        [(n, len(s), canonical_ids[s] if s else n) for n, s in enumerate(shingle_sets)],
    )


def test_large_groups_spanning_many_blocks_keep_all_members(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 8)
    monkeypatch.setattr(tiles, "SETS_PER_BLOCK", 12)
    rng, base_words = random.Random(3), words(77, 120)
    texts = generate_near_duplicates(1) + [
        apply_random_edits(base_words, rng.randrange(8), rng) for _ in range(300)
    ]
    texts += [
        " ".join(words(78, 400)[start : start + 100]) for start in range(0, 300, 8)
    ]
    rng.shuffle(texts)
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in enumerate(texts)}
    expected = find_connected_components(
        shingle_sets, find_similar_pairs_brute_force(shingle_sets, 80)
    )
    components_df = find_similar_components(create_df(spark, enumerate(texts)))
    same(
        collect_sorted_tuples(components_df),
        [(n, len(shingle_sets[n]), expected[n]) for n in shingle_sets],
    )


def test_shared_passage_alone_generates_few_candidates(spark):
    texts = [f"{generate_text(0, 80)} {generate_text(n, 40)}" for n in range(1, 200)]
    index = jaccard_join._build_index(
        create_df(spark, enumerate(texts)), "doc_id", "text", Similarity()
    )
    assert index.indexed.count() > 100
    assert jaccard_join._allocate_lookups(index).select("set_id").distinct().count() < 5


def test_only_counted_sets_are_broadcast(spark, monkeypatch, capsys):
    def explain_and_materialize(df, purpose):
        df.explain("formatted")
        return materialize(df, purpose)

    monkeypatch.setattr(tables, "materialize", explain_and_materialize)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    find_similar_components(
        create_df(spark, [(1, generate_text(1, 50)), (2, generate_text(1, 49))])
    ).explain("formatted")
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert [re.sub(r"#\d+L?", "", columns) for columns in broadcast_inputs] == [
        "[digest, size, own, lower, least]"
    ]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_handles_edge_case_rows(spark):
    long_doc_words = words(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS"),
        (5, "two\tWORDS"),
    ]
    rows += [(None, "two words"), (6, "É"), (7, "é"), (None, "alone")]
    rows += [(9, " ".join(long_doc_words)), (8, " ".join(long_doc_words[5_000:]))]
    same(
        collect_sorted_tuples(find_similar_components(create_df(spark, rows))),
        [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (5, 1, 4), (None, 1, 4)]
        + [(6, 1, 6), (7, 1, 7), (None, 1, None), (9, 59_996, 8), (8, 54_996, 8)],
    )


def test_dedup_keeps_one_document_per_group(spark):
    base_words = words(1, 14)
    expected = [
        (1, " ".join(base_words)),
        (3, " ".join(base_words[:9])),
        (4, None),
        (2, "same id"),
    ]
    docs_df = create_df(
        spark,
        [*expected, (2, " ".join(base_words[:12])), (None, " ".join(base_words[:13]))],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    same(collect_sorted_tuples(deduped_df, "doc_id", "text"), expected)


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_compatible_set_sizes_share_a_partitioning_with_enough_segments(percent):
    similarity = Similarity(5, percent)
    small_sizes, large_sizes = np.array([*combinations(range(1, 500), 2)]).T
    small_sizes, large_sizes = (
        sizes[100 * small_sizes >= percent * large_sizes]
        for sizes in (small_sizes, large_sizes)
    )
    small_band_tops = similarity.band_tops(small_sizes, False)
    needs_lower_band = similarity.band_tops(large_sizes, False) != small_band_tops
    assert (
        similarity.band_tops(large_sizes[needs_lower_band], True)
        == small_band_tops[needs_lower_band]
    ).all()
    segment_counts = similarity.segment_counts(small_sizes, False)
    assert (
        similarity.segment_counts(large_sizes[needs_lower_band], True)
        == segment_counts[needs_lower_band]
    ).all()
    assert (segment_counts > similarity.max_difference(small_sizes, large_sizes)).all()


def test_deletion_signature_matches_subset_signature():
    similarity = Similarity(1, 80)
    hashed_sets = similarity.hashed_sets(
        pa.array([generate_text(1, 100), generate_text(1, 99)])
    )
    segments = similarity.cut(hashed_sets, lower=False)
    changed_signatures = set(segments.signature[segments.owner == 1]) - set(
        segments.signature[segments.owner == 0]
    )
    assert len(changed_signatures) == 1 and changed_signatures <= set(
        segments.deletions()[:100]
    )


def test_each_long_chain_forms_one_component(spark):
    edges_df = spark.range(120).select(
        F.col("id").alias("a"), (F.col("id") + 2).alias("b")
    )
    labels = collect_sorted_tuples(connected_components(edges_df), "node", "component")
    assert sorted(node for node, _ in labels) == list(range(122))
    assert len({component for _, component in labels}) == 2
    assert all(node % 2 == component % 2 for node, component in labels)
