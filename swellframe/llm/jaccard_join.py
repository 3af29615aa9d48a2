"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (PVLDB 9(4), 2015), as a series of Spark jobs:

1. Deduplicate documents by shingle set and prune sets that provably have no match
   (``screening``).
2. Partition the remaining sets into segments by size band (``segments``). Build an inverted index
   of each segment's subset and its 1-deletion neighbours.
3. Generate candidates. Probing a subset finds all sets that are identical in that segment; also
   probing the neighbours finds all that differ there by one shingle. Each lookup is therefore a
   *unit* that proves one difference from every set it does not return. A set needs one more unit
   than its maximum allowed number of differences, and picks the units with the shortest posting
   lists, which skips boilerplate.
4. Verify the candidates from the selected posting lists exactly (``tiles``).

Texts are lowercased (A-Z only), split on ASCII whitespace and never truncated. A text shorter than
the shingle width produces a single shingle. Null, empty and blank texts produce no shingles and no
matches. The similarity threshold is inclusive. IDs only label the output, so they may be null or
duplicated. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellframe.llm.batches import iter_slices, sanitize_text
from swellframe.llm.components import connected_components
from swellframe.llm.screening import compute_set_metadata, filter_candidate_sets
from swellframe.llm.segments import Similarity
from swellframe.llm.tables import broadcast_if_small, row_key, salted_join, stored
from swellframe.llm.tiles import assign_blocks, find_verified_pairs

DEFAULT_SIMILARITY = Similarity(width=5, percent=80)

# Minimum number of sets at which pre-clustering a group is cheaper than comparing all its pairs.
CROWD = 64

_SUBSET, _EMPTY_SUBSET, _DELETION = range(3)
_NO_CLUSTER = -1


class SimilarPairs(NamedTuple):
    """Similarity join result, with documents that share a shingle set grouped into one class.

    Attributes:
        members: One row per input row, with ``doc_id``, ``n_shingles`` and ``class_id`` (the
            minimum ID among documents with the same shingle set).
        links: One row per pair of similar classes, with ``class_a``, ``class_b``, ``n_shared`` and
            ``n_union``.
    """

    members: DataFrame
    links: DataFrame


class _Index(NamedTuple):
    """Input ``rows``, their distinct ``sets``, the ``indexed`` sets and their shared postings."""

    rows: DataFrame
    sets: DataFrame
    indexed: DataFrame
    postings: DataFrame


def find_similar_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: Similarity = DEFAULT_SIMILARITY,
) -> DataFrame:
    """Group documents into the connected components of the similarity graph.

    Members of a large cluster are no longer compared once they are known to be connected, so the
    cost for a cluster of near-duplicates is linear in its size rather than quadratic.

    Returns:
        One row per input row, including duplicates, with ``doc_id``, ``n_shingles`` and
        ``component_id`` (the minimum non-null ID in the component).
    """
    labelled = _assign_components(
        _build_index(docs, id_col, text_col, similarity), similarity
    )
    return _select_doc_labels(labelled, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: Similarity = DEFAULT_SIMILARITY,
) -> DataFrame:
    """Keep the document with the minimum ID in each component from ``find_similar_components``.

    All input columns are preserved. Rows with the same ID and text count as one document and are
    kept or dropped together.
    """
    labelled = _assign_components(
        _build_index(docs, id_col, text_col, similarity), similarity
    )
    drop_keys = (
        labelled.filter(F.col("key") != F.col("least.key")).select("key").distinct()
    )
    drop_keys = broadcast_if_small(stored(drop_keys, "near-copies"), 200_000)
    return docs.join(
        drop_keys,
        row_key(docs[id_col], docs[text_col]) == drop_keys["key"],
        "left_anti",
    )


def find_similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: Similarity = DEFAULT_SIMILARITY,
) -> SimilarPairs:
    """Find all similar pairs of distinct sets, including every pair in a near-duplicate cluster."""
    index = _build_index(docs, id_col, text_col, similarity)
    unclustered = index.indexed.select(
        "set_id", "size", F.lit(_NO_CLUSTER).cast("long").alias("crowd")
    )
    pairs = find_verified_pairs(
        _route_to_blocks(index, unclustered), index.indexed, similarity, spanning=False
    )
    pairs = stored(pairs, "links")
    class_ids = index.indexed.select("set_id", "least.key.id").hint("merge")
    class_pairs = pairs.join(class_ids.toDF("a", "id_a"), "a").join(
        class_ids.toDF("b", "id_b"), "b"
    )
    sorted_ids = F.sort_array(F.array("id_a", "id_b"))
    members = salted_join(
        index.rows, index.sets.select("digest", "least"), "digest", "key", "left"
    )
    return SimilarPairs(
        _select_doc_labels(members, "class_id"),
        class_pairs.select(
            sorted_ids[0].alias("class_a"),
            sorted_ids[1].alias("class_b"),
            "n_shared",
            "n_union",
        ),
    )


def _select_doc_labels(labelled: DataFrame, label: str) -> DataFrame:
    return labelled.select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("least.key.id", "key.id").alias(label),
    )


def _build_index(
    docs: DataFrame, id_col: str, text_col: str, similarity: Similarity
) -> _Index:
    docs = docs.select(
        row_key(docs[id_col], docs[text_col]).alias("key"),
        sanitize_text(docs[text_col]).alias("text"),
    )
    rows = stored(compute_set_metadata(docs, similarity), "rows")
    min_key = F.min(F.struct(F.col("key.id").isNull().alias("unnamed"), "key")).alias(
        "least"
    )
    sets = (
        rows.filter(F.col("size") > 0)
        .groupBy("digest", "size", "own", "lower")
        .agg(min_key)
    )
    sets = stored(sets, "sets")
    candidates = stored(filter_candidate_sets(sets, docs, similarity), "doubtful")
    candidates = broadcast_if_small(candidates, 200_000)
    indexed = (
        docs.join(candidates, F.col("key") == F.col("least.key")).drop("key").distinct()
    )
    indexed = stored(
        indexed.withColumn("set_id", F.monotonically_increasing_id()), "indexed"
    )
    postings = stored(_shared_postings(indexed, similarity), "postings")
    return _Index(rows.select("key", "digest", "size"), sets, indexed, postings)


def _shared_postings(indexed: DataFrame, similarity: Similarity) -> DataFrame:
    """Return postings that can match another set, with their signature's two posting list lengths.

    A set is indexed only in its own size band. In the lower band it only probes the index.
    """
    postings = indexed.select("set_id", "text").mapInArrow(
        partial(_generate_postings, similarity),
        "signature long, set_id long, in_lower boolean, segment int, kind byte",
    )
    is_indexed = ~F.col("in_lower")
    is_subset = F.col("kind") != _DELETION
    list_stats = postings.groupBy("signature").agg(
        F.count_if(is_indexed & is_subset).alias("subsets"),
        F.count_if(is_indexed & ~is_subset).alias("deletions"),
        F.count_if(~is_indexed & is_subset).alias("visitors"),
        F.count("*").alias("postings"),
    )
    can_match = ((F.col("subsets") > 0) & (F.col("postings") > 1)) | (
        (F.col("deletions") > 0) & (F.col("visitors") > 0)
    )
    return postings.join(
        stored(list_stats.filter(can_match).drop("postings"), "lists"), "signature"
    )


def _generate_postings(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        remaining_ids = batch["set_id"].to_numpy()
        for texts in iter_slices([batch["text"]]):
            set_ids, remaining_ids = np.split(remaining_ids, [len(texts)])
            sets = similarity.hashed_sets(texts)
            for in_lower in (False, True):
                segments = similarity.cut(sets, in_lower)
                subset_idx = np.concatenate(
                    [np.arange(len(segments.owner)), segments.home]
                )
                kind = np.full(len(subset_idx), _DELETION, np.int8)
                kind[: len(segments.owner)] = np.where(
                    segments.filled, _SUBSET, _EMPTY_SUBSET
                )
                yield pa.record_batch(
                    {
                        "signature": np.append(
                            segments.signature, segments.deletions()
                        ).view(np.int64),
                        "set_id": set_ids[segments.owner[subset_idx]],
                        "in_lower": np.full(len(subset_idx), in_lower),
                        "segment": segments.segment[subset_idx].astype(np.int32),
                        "kind": kind,
                    }
                )


def _allocate_lookups(index: _Index) -> DataFrame:
    """Select the posting lists to probe: those in each set's cheapest units that hold another set.

    The cost of a segment's first unit is the length of its subset's posting list. The second unit
    requires the first and costs the total length of the lists one deletion away. A band provides
    two units per segment, so the most expensive surplus units are skipped. Zero-cost units have no
    rows.
    """
    is_subset = F.col("kind") != _DELETION
    is_indexed = ~F.col("in_lower")

    def build_lookup(unit: Column, of_deletions: bool, length: Column) -> Column:
        fields = {"unit": unit, "of_deletions": F.lit(of_deletions), "length": length}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    n_other_sets = F.col("subsets") - (is_subset & is_indexed).cast("int")
    lookup_options = F.array(
        build_lookup(F.when(is_subset, 1).otherwise(2), False, n_other_sets),
        build_lookup(
            F.lit(2), True, F.when(is_subset, F.col("deletions")).otherwise(0)
        ),
    )
    # Skipping a first unit also skips the second, so the second needs a row even at zero cost.
    lookups = index.postings.select("*", F.inline(lookup_options)).filter(
        (F.col("length") > 0) | (is_subset & (n_other_sets > 0))
    )
    band = F.when(F.col("in_lower"), F.col("lower")).otherwise(F.col("own"))
    band_window = Window.partitionBy("set_id", "in_lower")
    segment_window = Window.partitionBy("set_id", "in_lower", "segment")
    first_cost, second_cost = (
        F.sum(F.when(F.col("unit") == unit, F.col("length"))).over(segment_window)
        for unit in (1, 2)
    )
    cost_window = band_window.orderBy(F.desc("cost"), F.desc("unit"), "segment")
    return (
        lookups.join(index.indexed.select("set_id", "own", "lower"), "set_id")
        .withColumn("spare", 2 * band["segments"] - (band["smaller_partner"] + 1))
        .withColumn(
            "cost",
            F.when(F.col("unit") == 1, first_cost).otherwise(
                F.greatest(first_cost, second_cost)
            ),
        )
        .withColumn("rank", F.dense_rank().over(cost_window))
        .filter((F.col("rank") > F.col("spare")) & (F.col("length") > 0))
        .select("set_id", "signature", "of_deletions")
    )


def _route_to_blocks(index: _Index, clusters: DataFrame) -> DataFrame:
    """Map each set to the blocks with which it shares a probed posting list.

    ``clusters`` holds each set's cluster ID in ``crowd``. Sets in the same cluster need no further
    comparison. Unclustered sets use their longest posting list as the blocking key, which keeps
    near-duplicates together.
    """
    longest_list = F.min(F.struct("kind", -_posting_list_length(), "signature"))[
        "signature"
    ]
    blocking_keys = index.postings.groupBy("set_id").agg(longest_list.alias("home"))
    group_key = F.when(F.col("crowd") == _NO_CLUSTER, F.col("home")).otherwise(
        F.col("crowd")
    )
    members = stored(
        blocking_keys.join(clusters, "set_id").withColumn("group", group_key), "groups"
    )
    blocks = assign_blocks(members).select("set_id", "crowd", "block")

    index_entries = index.postings.filter(~F.col("in_lower")).select(
        "set_id", "signature", (F.col("kind") == _DELETION).alias("of_deletions")
    )
    lookups = _allocate_lookups(index).withColumn("asks", F.lit(True))
    entries = lookups.unionByName(index_entries.withColumn("asks", F.lit(False)))
    list_id = F.xxhash64("signature", "of_deletions").alias("list")
    entries = stored(
        entries.select("set_id", list_id, "asks").join(blocks, "set_id"), "entries"
    )

    # Join to blocks at the cluster level first to avoid generating pairs within a cluster.
    join_keys = ["list", "asks", "crowd"]
    other_side = entries.select("list", ~F.col("asks"), "crowd", "block").distinct()
    block_matches = (
        entries.select(*join_keys)
        .distinct()
        .join(
            other_side.toDF("list", "asks", "other_crowd", "other_block"),
            ["list", "asks"],
        )
        .filter(
            (F.col("crowd") != F.col("other_crowd")) | (F.col("crowd") == _NO_CLUSTER)
        )
    )
    return (
        entries.join(block_matches, join_keys)
        .select("set_id", "block", "other_block")
        .distinct()
    )


def _posting_list_length() -> Column:
    return F.col("subsets") + F.col("visitors")


def _precluster(index: _Index, similarity: Similarity) -> DataFrame:
    """Connect most members of each large near-duplicate cluster in time linear in its size.

    Each set is compared within one random block from each of its two longest posting lists. The two
    block assignments overlap, which connects the blocks. A later pass finds any missed edges.
    """
    length_window = Window.partitionBy("set_id").orderBy(
        _posting_list_length().desc(), "signature"
    )
    members = (
        index.postings.filter(
            (F.col("kind") == _SUBSET) & (_posting_list_length() >= CROWD)
        )
        .withColumn("rank", F.row_number().over(length_window))
        .filter(F.col("rank") <= 2)
        .join(index.indexed.select("set_id", "size"), "set_id")
        .select("set_id", "size", F.col("signature").alias("group"))
    )
    routes = assign_blocks(stored(members, "crowded")).withColumn(
        "other_block", F.col("block")
    )
    edges = find_verified_pairs(routes, index.indexed, similarity, spanning=True)
    return connected_components(stored(edges, "links"))


def _assign_components(index: _Index, similarity: Similarity) -> DataFrame:
    """Label each row with its component's minimum key in ``least`` (null if it has no shingles)."""
    preclusters = _precluster(index, similarity)
    large_clusters = (
        preclusters.groupBy("component").count().filter(F.col("count") >= CROWD)
    )
    clusters = preclusters.join(large_clusters, "component").select(
        F.col("node").alias("set_id"), F.col("component").alias("crowd")
    )
    clusters = index.indexed.select("set_id", "size").join(clusters, "set_id", "left")
    routes = _route_to_blocks(index, clusters.fillna({"crowd": _NO_CLUSTER}))
    edges = find_verified_pairs(routes, index.indexed, similarity, spanning=True)
    components = connected_components(stored(edges.union(preclusters), "links"))

    linked_sets = index.indexed.select("set_id", "digest", "least").join(
        components.withColumnRenamed("node", "set_id"), "set_id"
    )
    representatives = linked_sets.groupBy("component").agg(
        F.min("least").alias("leader")
    )
    set_labels = salted_join(
        linked_sets, representatives, "component", "set_id"
    ).select("digest", "leader")
    sets = index.sets.join(
        stored(set_labels, "leaders").hint("merge"), "digest", "left"
    )
    sets = sets.select("digest", F.coalesce("leader", "least").alias("least"))
    return salted_join(index.rows, sets, "digest", "key", "left")
