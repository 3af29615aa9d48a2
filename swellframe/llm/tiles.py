"""Final stage of the Jaccard join: exact verification of candidates in bounded-size tiles.

Candidate pairs are never materialized as rows. Sets are partitioned into bounded-size *blocks*, and
a *tile* holds the sets from two blocks that have a candidate in the other block. One task intersects
their actual shingles, so a text is shuffled once per paired block rather than once per candidate.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.llm.segments import Similarity
from swellframe.llm.tables import salted_join

SHINGLES_PER_BLOCK = 150_000
SETS_PER_BLOCK = 1_000

_MATRIX_COLUMNS = 2_048
_LINKS_PER_BATCH = 10_000
_LINK_COLUMNS = ["a", "b", "n_shared", "n_union"]


def assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition the sets (``set_id``, ``size``) of each ``group`` into target-size blocks."""
    block_fraction = F.greatest(
        F.col("size") / SHINGLES_PER_BLOCK, F.lit(1 / SETS_PER_BLOCK)
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    block_index = F.pmod(F.xxhash64("group", "set_id"), "blocks")
    joined = salted_join(members, block_counts, "group", "set_id")
    return joined.withColumn("block", F.xxhash64("group", block_index)).drop(
        "group", "blocks"
    )


def find_verified_pairs(
    routes: DataFrame, texts: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Return the similar pairs ``(a, b, n_shared, n_union)`` in each tile, with set IDs a < b.

    Args:
        routes: One row per ``set_id``, its ``block``, and each ``other_block`` to compare it with.
        texts: The ``text`` of each ``set_id``.
        spanning: Return only spanning edges for each tile, linking each set to the lowest set ID
            in its connected component within the tile. The count columns are omitted.
    """
    block_cols = ("block", "other_block")
    return (
        routes.join(texts.select("set_id", "text"), "set_id")
        .select(
            F.concat_ws(":", F.least(*block_cols), F.greatest(*block_cols)).alias(
                "tile"
            ),
            "set_id",
            (F.col("block") <= F.col("other_block")).alias("on_left"),
            (F.col("block") >= F.col("other_block")).alias("on_right"),
            F.col("text").cast("binary"),
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "set_id")
        .mapInArrow(
            partial(_verify_tiles, similarity, spanning),
            ", ".join(
                f"{name} long" for name in _LINK_COLUMNS[: 2 if spanning else None]
            ),
        )
    )


def _verify_tiles(
    similarity: Similarity, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    pending, count = [], 0
    for _, tile_rows in groupby(rows, key=itemgetter(0)):
        _, ids, on_left, on_right, texts = zip(*tile_rows, strict=True)
        ids = np.array(ids)
        a, b, *counts = _find_tile_pairs(
            similarity, texts, np.array(on_left), np.array(on_right)
        )
        if spanning:
            (a, b), counts = _spanning_star_edges(a, b, len(ids)), []
        pending.append(np.stack([ids[a], ids[b], *counts]))
        count += len(a) + 1
        if count >= _LINKS_PER_BATCH:
            yield _to_record_batch(pending)
            pending, count = [], 0
    if pending:
        yield _to_record_batch(pending)


def _to_record_batch(links: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(_LINK_COLUMNS, np.concatenate(links, axis=1), strict=False))
    )


def _find_tile_pairs(
    similarity: Similarity,
    texts: tuple[bytes, ...],
    on_left: np.ndarray,
    on_right: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the indices, intersection size and union size of each distinct similar pair in a tile."""
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    sets = [
        np.array(
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in similarity.shingles(text)
            ]
        )
        for text in texts
    ]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    intersection = _intersection_sizes(
        np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), left, right
    )
    union = sizes[left, None] + sizes[right] - intersection
    i, j = np.nonzero(100 * intersection >= similarity.percent * union)
    dedup_mask = (left[i] < right[j]) | ~on_right[left[i]]
    i, j = i[dedup_mask], j[dedup_mask]
    return (
        np.minimum(left[i], right[j]),
        np.maximum(left[i], right[j]),
        intersection[i, j],
        union[i, j],
    )


def _intersection_sizes(
    holder: np.ndarray, shingle_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets using chunked incidence matrix products."""
    is_repeated = np.bincount(shingle_ids) > 1
    chunk_ids, column = np.divmod(
        np.cumsum(is_repeated)[shingle_ids] - 1, _MATRIX_COLUMNS
    )
    chunk_ids[~is_repeated[shingle_ids]] = -1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in range(chunk_ids.max() + 1):
        in_chunk = chunk_ids == chunk_id
        matrix = np.zeros((holder[-1] + 1, _MATRIX_COLUMNS), np.float32)
        matrix[holder[in_chunk], column[in_chunk]] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return overlaps


def _spanning_star_edges(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each connected component's lowest node to its other nodes in a small graph."""
    root = np.arange(n_nodes)
    while (roots_differ := root[a] != root[b]).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(n_nodes))
    return root[non_roots], non_roots
