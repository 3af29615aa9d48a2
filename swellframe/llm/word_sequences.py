"""Count n-grams in encoded texts, encode them as table keys, and build Bloom filters over the keys.

An n-gram's key is its concatenated token ids, so keys are compact and collision-free. Hashes are
only used to rule out matches; equality is always decided by comparing keys.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.llm.batches import iter_slices
from swellframe.llm.packets import (
    PACKET_SCHEMA,
    pack,
    pack_numbers,
    cogroup_by_bucket,
    unpack_numbers,
)
from swellframe.llm.vocabulary import ID_DTYPE

MAX_FILTER_CELLS = 1 << 21

# Column slices of an n-gram id matrix: all tokens, all but the last, and all but the first.
WHOLE = np.s_[:, :]
CONTEXT = np.s_[:, :-1]
SUFFIX = np.s_[:, 1:]

_CELLS_PER_STRIP = 1 << 14
_STRIP_SCHEMA = "start long, cells binary"

# Precomputed bit masks. Each key sets one of them in its Bloom filter cell.
_BIT_MASKS = np.bitwise_or.reduce(
    1 << np.random.RandomState(0).randint(64, size=(4, 4096)), axis=0
)


class BloomFilter(NamedTuple):
    """A Bloom filter. It has no false negatives, and its false positive rate grows as it fills."""

    cells: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        cell_indices, masks = _cell_bits(hashes, len(self.cells))
        return self.cells.take(cell_indices) & masks == masks


def sequence_dtype(length: int) -> np.dtype:
    """Return the row dtype of an n-gram table. The meaning of ``value`` depends on the table."""
    return np.dtype([("ids", ID_DTYPE, (length,)), ("count", "i8"), ("value", "f8")])


def build_sequence_rows(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build n-gram rows from ids and counts, with ``value`` initialized to zero."""
    rows = np.zeros(len(ids), sequence_dtype(ids.shape[1]))
    rows["ids"], rows["count"] = ids, counts
    return rows


def with_values(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a copy of ``rows`` with the ``value`` field replaced."""
    rows = rows.view(np.uint8).copy().view(rows.dtype)
    rows["value"] = values
    return rows


def partition_by_hash(
    rows: np.ndarray, n_buckets: int, key_slice: tuple[slice, slice] = WHOLE
) -> pa.RecordBatch:
    """Hash-partition rows into packets by the ids that ``key_slice`` selects."""
    return pack(hash_keys(rows["ids"][key_slice]), rows, n_buckets)


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Unpack packets into n-gram rows, yielding one array per batch and ``length`` value."""
    for batch in batches:
        for length in batch["length"].unique():
            packed = batch["numbers"].filter(pc.equal(batch["length"], length))
            yield unpack_numbers(packed, sequence_dtype(length.as_py()))


def count_sequences(
    texts: DataFrame,
    length: int,
    shorter: BloomFilter | None,
    min_count: int,
    n_buckets: int,
    n_output_buckets: int,
) -> DataFrame:
    """Count the frequent n-grams of ``length`` tokens in the texts' ``ids``, bucketed by suffix.

    ``shorter`` is a Bloom filter of the frequent (n-1)-grams. An n-gram can only be frequent if its
    prefix and suffix are both in the filter, so all others are pruned before the shuffle.
    """

    def merge_counts(packets: pa.Array) -> list[pa.RecordBatch]:
        rows = decode_keys(packets, length + 1)
        keys = encode_keys(rows[:, :-1]).dictionary_encode()
        counts = np.bincount(keys.indices.to_numpy(), rows[:, -1])
        frequent_indices = np.flatnonzero(counts >= min_count)
        ids = decode_keys(keys.dictionary.take(frequent_indices), length)
        return [
            partition_by_hash(
                build_sequence_rows(ids, counts[frequent_indices]),
                n_output_buckets,
                SUFFIX,
            )
        ]

    count_partition = partial(_count_in_slices, length, shorter, n_buckets)
    return cogroup_by_bucket(
        [texts.select("ids").mapInArrow(count_partition, PACKET_SCHEMA)], merge_counts
    )


def preceded(hashes: np.ndarray | np.uint64, ids: np.ndarray) -> np.ndarray:
    """Return the n-gram hashes after prepending a token to each. The empty n-gram hashes to 0."""
    hashes = hashes ^ ids
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def count_duplicates(
    hashes: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate rows, returning their hashes and the rows with a count column appended.

    Collisions in the high hash bits may leave a row with partial counts, which the caller must sum.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    # Sorting hashes with the row index in their low bits is several times faster than argsort.
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    columns = [column.take(order) for column in columns]
    is_group_start = np.zeros(len(order), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_group_start)
    merged = [
        *(column.take(starts) for column in columns),
        np.diff(starts, append=len(order)),
    ]
    return hashes.take(order.take(starts)), np.stack(
        merged, axis=1, dtype=ID_DTYPE, casting="unsafe"
    )


def find_first_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each ``ids`` row's first match in ``lookup_ids``, or -1 if absent."""
    return (
        pc.index_in(encode_keys(ids), encode_keys(lookup_ids)).fill_null(-1).to_numpy()
    )


def encode_keys(ids: np.ndarray) -> pa.Array:
    """Encode each row of token ids as a fixed-width binary key."""
    key_type = pa.binary(ids.shape[1] * ID_DTYPE.itemsize)
    return pa.Array.from_buffers(key_type, len(ids), [None, pa.py_buffer(ids.ravel())])


def decode_keys(keys: pa.Array, width: int) -> np.ndarray:
    """Decode fixed-width binary keys into rows of ``width`` token ids."""
    return unpack_numbers(keys, ID_DTYPE).reshape(-1, width)


def hash_keys(ids: np.ndarray) -> np.ndarray:
    """Hash each row of token ids."""
    return reduce(preceded, ids.T[::-1], np.zeros(len(ids), np.uint64))


def build_key_filter(packets: DataFrame) -> BloomFilter:
    """Build a size-capped n-gram Bloom filter from materialized packets with a ``length`` column."""
    row_bytes = F.col("length") * ID_DTYPE.itemsize + sequence_dtype(0).itemsize
    (n_keys,) = packets.select(F.sum(F.length("numbers") / row_bytes)).first()
    n_cells = min(int(n_keys or 0) // 4 + 1, MAX_FILTER_CELLS)
    segments = packets.mapInArrow(
        partial(_build_partial_filter, n_cells), _STRIP_SCHEMA
    )
    cells = np.zeros(n_cells, np.int64)
    for start, bits in (
        segments.groupBy("start")
        .applyInArrow(_merge_filter_segments, _STRIP_SCHEMA)
        .collect()
    ):
        cells[start : start + _CELLS_PER_STRIP] = np.frombuffer(bits, np.int64)
    return BloomFilter(cells)


def _count_in_slices(
    length: int,
    shorter: BloomFilter | None,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in iter_slices(batch["ids"] for batch in batches):
        ids = unpack_numbers(texts, ID_DTYPE)
        is_valid_end = np.logical_and.reduce(
            [np.roll(ids > 0, lag) for lag in range(length - 1)]
        )
        ends, hashes = np.flatnonzero(is_valid_end), np.uint64(0)
        for lag in range(length - 1):
            hashes = preceded(hashes, ids.take(ends - lag))
        if shorter is not None:
            hits = np.flatnonzero(shorter.passes(hashes))
            ends, hashes = ends.take(hits), hashes.take(hits)
        candidates = np.flatnonzero(np.diff(ends) == 1) + 1
        ends = ends.take(candidates)
        columns = [ids.take(ends - lag) for lag in reversed(range(length))]
        yield pack(
            *count_duplicates(preceded(hashes.take(candidates), columns[0]), columns),
            n_buckets
        )


def _build_partial_filter(
    n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a Bloom filter over one partition's keys and split it into segments."""
    cells = np.zeros(n_cells, np.int64)
    for rows in unpack_batches(batches):
        np.bitwise_or.at(cells, *_cell_bits(hash_keys(rows["ids"]), n_cells))
    starts = np.arange(0, n_cells, _CELLS_PER_STRIP)
    yield pa.record_batch({"start": starts, "cells": pack_numbers(cells, starts)})


def _merge_filter_segments(strips: pa.Table) -> pa.Table:
    partial_cells = unpack_numbers(strips["cells"].combine_chunks(), np.int64).reshape(
        len(strips), -1
    )
    cells = np.bitwise_or.reduce(partial_cells).tobytes()
    return pa.table({"start": strips["start"][:1], "cells": [cells]})


def _cell_bits(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    cell_indices = (hashes >> np.uint64(32)).view(np.int64) * n_cells >> 32
    return cell_indices, _BIT_MASKS.take(hashes.view(np.int64) & (len(_BIT_MASKS) - 1))
