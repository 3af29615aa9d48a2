"""Pack many short keys and their numeric values into few rows to reduce per-row shuffle overhead.

A *packet* holds the records from one slice of a task that belong to one hash *bucket*. Equal keys
are therefore co-located in a bucket, where the full keys are compared. Keys must either be strings
without line feeds or be included in the numeric values.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.llm.batches import run_starts, utf8_bytes

PACKET_SCHEMA = "bucket long, numbers binary"
KEYED_PACKET_SCHEMA = f"{PACKET_SCHEMA}, keys string"

MatchFn = Callable[[pa.RecordBatch, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def pack(
    hashes: np.ndarray,
    numbers: np.ndarray,
    n_buckets: int,
    keys: pa.Array | None = None,
) -> pa.RecordBatch:
    """Partition records by hash and return one packet per non-empty bucket."""
    shift = np.uint64(32)
    buckets = (hashes >> shift) * np.uint64(n_buckets) >> shift
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = run_starts(buckets[order])
    packets = {
        "bucket": buckets[order[starts]].astype(np.int64),
        "numbers": pack_numbers(numbers.take(order, axis=0), starts),
    }
    if keys is not None:
        key_lists = pa.ListArray.from_arrays(
            np.append(starts, len(order)), keys.take(order)
        )
        packets["keys"] = pc.binary_join(key_lists, pa.scalar("\n", keys.type))
    return pa.record_batch(packets)


def to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Combine arrays of different dtypes into a structured array so they can be packed together."""
    return np.asarray(np.rec.fromarrays(fields, dtype))


def pack_numbers(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``numbers`` along its first axis at ``starts`` and serialize each chunk to bytes."""
    byte_offsets = np.append(starts, len(numbers)).astype(np.int64) * numbers[:1].nbytes
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(numbers.ravel().view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack_keys(packed: pa.Array) -> pa.ListArray:
    """Return the list of keys in each packet."""
    return pc.split_pattern(packed, "\n")


def unpack_numbers(packed: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Deserialize the numeric values of all packets into one flat array."""
    return utf8_bytes(packed)[0].view(dtype)


def attach_to_first_row(packets: pa.RecordBatch, n_rows: int) -> pa.ListArray:
    """Build a list column with all of a slice's packets in the first row and the others empty."""
    return pa.ListArray.from_arrays(
        [0] + [len(packets)] * n_rows, packets.to_struct_array()
    )


def cogroup_by_bucket(
    tables: Sequence[DataFrame],
    bucket_fn: Callable[..., Sequence[pa.RecordBatch]],
    output_cols: Sequence[str] = ("numbers",),
) -> DataFrame:
    """Cogroup packet tables by bucket and apply ``bucket_fn`` to each group.

    ``bucket_fn`` receives one ``numbers`` array per input table and returns one batch of packets
    per name in ``output_cols``. Each output table is stored in its own column, so
    ``select_packet_table`` can scan one without reading the others.
    """
    n_sides = len(tables)

    def process_bucket(packets: pa.Table) -> pa.Table:
        sides = (
            packets["numbers"].filter(pc.equal(packets["side"], i))
            for i in range(n_sides)
        )
        results = zip(
            bucket_fn(*(side.combine_chunks() for side in sides)),
            output_cols,
            strict=True,
        )
        output_tables = (
            pa.table(result.columns, ["bucket", name]) for result, name in results
        )
        return pa.concat_tables(output_tables, promote_options="default")

    sides = (
        df.selectExpr("bucket", "numbers", f"{i} AS side")
        for i, df in enumerate(tables)
    )
    schema = ", ".join(["bucket long", *(f"{name} binary" for name in output_cols)])
    return (
        reduce(DataFrame.union, sides)
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def select_packet_table(cogrouped_df: DataFrame, name: str) -> DataFrame:
    """Select the named packet table from the output of ``cogroup_by_bucket``."""
    return cogrouped_df.selectExpr("bucket", f"{name} AS numbers").filter(
        "numbers IS NOT NULL"
    )


def lookup_join(probe_df: DataFrame, lookup_df: DataFrame, match: MatchFn) -> DataFrame:
    """Join the probe packets of each ``slice`` to a lookup table's packets by bucket.

    ``match`` receives a batch of probe packets from one bucket and all lookup packets in that
    bucket. It returns the result values and, in ascending order, the index of the probe packet that
    each value belongs to.

    Returns:
        A DataFrame with ``slice`` and ``numbers`` columns.
    """
    return (
        probe_df.unionByName(lookup_df, allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions("bucket", F.asc_nulls_first("slice"))
        .mapInArrow(partial(_probe_buckets, match), "slice binary, numbers binary")
    )


def _probe_buckets(
    match: MatchFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each bucket's lookup rows (null ``slice``, sorted first) and stream its probe rows."""
    for bucket_batches in _group_by_bucket(batches):
        lookup_batches = []
        for batch in bucket_batches:
            if n_lookup_rows := batch["slice"].null_count:
                lookup_batches.append(batch.slice(0, n_lookup_rows))
            if lookup_batches and len(probes := batch.slice(n_lookup_rows)):
                numbers, packet_idx = match(probes, pa.concat_batches(lookup_batches))
                starts = run_starts(packet_idx)
                columns = probes["slice"].take(packet_idx[starts]), pack_numbers(
                    numbers, starts
                )
                yield pa.record_batch(list(columns), ["slice", "numbers"])


def _group_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one iterator of packet batches per bucket. The input must be sorted by bucket."""
    chunks = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [*run_starts(batch["bucket"].to_numpy()), len(batch)]
        )
    )
    return (
        group
        for _, group in groupby(chunks, key=lambda chunk: chunk["bucket"][0].as_py())
    )
