"""First stage of the Jaccard join: a cheap prefilter for sets that cannot match any other set.

A *private* subset occurs in only one set, so it adds at least one difference from every other set.
A set with more private subsets than the maximum difference allowed for a similar pair cannot have
a match and is excluded from the index. This is the only stage that shuffles data for every
document, so signatures are packed to about two bytes per shingle per band.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.llm.batches import (
    run_starts,
    iter_slices,
    utf8_bytes,
    with_computed_columns,
)
from swellframe.llm.segments import Similarity

_SUBSETS_PER_BUCKET = 2_000_000
_SHARED_OWNER = -1
_BANDS = {"own": False, "lower": True}
_BAND_TYPE = "struct<holder:long, top:long, segments:long, any_partner:long, smaller_partner:long>"

# A packet stores signatures grouped by owner, with the owner IDs run-length encoded.
_PACKET_DTYPES = {"signatures": np.uint32, "holders": np.int64, "lengths": np.int32}


def compute_set_metadata(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``text`` with the ``digest``, ``size`` and band metadata of its shingle set.

    The ``own`` and ``lower`` structs contain the set's owner ID in that band (``holder``), the
    band's maximum set size (``top``), its number of ``segments``, and the maximum symmetric
    difference from any match (``any_partner``) or a smaller match (``smaller_partner``) in the band.
    """

    def compute_metadata(texts: pa.Array) -> list[pa.Array]:
        sets = similarity.hashed_sets(texts)
        sizes, digests = sets.sizes(), sets.digests()
        columns = [pa.array(digests, pa.binary()), pa.array(sizes)]
        for lower in _BANDS.values():
            upper_bounds = similarity.band_tops(sizes, lower)
            max_match_sizes = (
                upper_bounds if lower else similarity.largest_partner(sizes)
            )
            fields = {
                "holder": _compute_owner_ids(digests, lower),
                "top": upper_bounds,
                "segments": similarity.segment_counts(sizes, lower),
                "any_partner": similarity.max_difference(sizes, max_match_sizes),
                "smaller_partner": similarity.max_difference(
                    sizes, np.minimum(sizes, upper_bounds)
                ),
            }
            columns.append(
                pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
        return columns

    column_types = {
        "digest": "binary",
        "size": "long",
        **dict.fromkeys(_BANDS, _BAND_TYPE),
    }
    return with_computed_columns(
        docs, docs["text"], compute_metadata, column_types
    ).drop("text")


def filter_candidate_sets(
    sets: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the distinct ``sets`` of ``docs`` with few enough private subsets to match in a band."""
    bands = sets.select("digest", F.inline(F.array(*_BANDS))).filter(
        F.col("segments") > 0
    )
    # Bands never share signatures, so bucket each band separately. A set then spans few buckets.
    subset_counts = bands.groupBy("top").agg(F.sum("segments")).collect()
    buckets = {
        bound: max(n_subsets // _SUBSETS_PER_BUCKET, 1)
        for bound, n_subsets in subset_counts
    }
    schema = ", ".join(["bucket long", *(f"{name} binary" for name in _PACKET_DTYPES)])
    private_counts = (
        docs.select("text")
        .mapInArrow(partial(_generate_packets, similarity, buckets), schema)
        .groupBy("bucket")
        .applyInArrow(_count_private_subsets, "holder long, private long")
        .groupBy("holder")
        .agg(F.sum("private").alias("private"))
    )
    owners = bands.groupBy("holder").agg(
        F.collect_list("digest").alias("digests"),
        F.max("any_partner").alias("any_partner"),
    )
    # Keep sets whose owner IDs collide, since their combined count cannot rule out a match.
    is_candidate = (F.coalesce("private", F.lit(0)) <= F.col("any_partner")) | (
        F.size("digests") > 1
    )
    candidates = owners.join(private_counts, "holder", "left").filter(is_candidate)
    return sets.join(
        candidates.select(F.explode("digests").alias("digest")), "digest", "left_semi"
    )


def _compute_owner_ids(digests: list[bytes], lower: bool) -> np.ndarray:
    """Return non-negative set IDs for a band. Duplicate sets get one ID and count as one owner."""
    digest_prefixes = np.frombuffer(b"".join(digests), np.int64)[::2]
    return digest_prefixes & (2**63 - 2) | lower


def _generate_packets(
    similarity: Similarity,
    buckets: Mapping[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text slice and bucket, deduplicating its signatures to limit skew."""
    for texts in iter_slices(batch.column(0) for batch in batches):
        sets = similarity.hashed_sets(texts)
        digests, subsets = sets.digests(), []
        for lower in _BANDS.values():
            segmented, upper_bounds = similarity.cut(sets, lower), similarity.band_tops(
                sets.sizes(), lower
            )
            owner = segmented.owner[segmented.filled]
            signature = segmented.signature[segmented.filled]
            n_buckets = np.array(
                [buckets.get(bound, 1) for bound in upper_bounds.tolist()]
            )
            bucket = (
                upper_bounds[owner] << 30
                | (signature >> np.uint64(32)).view(np.int64) % n_buckets[owner]
            )
            # 32 bits are enough within a bucket: a collision only makes a subset appear shared.
            subsets.append(
                (
                    bucket,
                    signature.astype(np.uint32),
                    _compute_owner_ids(digests, lower)[owner],
                )
            )
        bucket, signatures, owner_ids = map(np.concatenate, zip(*subsets, strict=True))
        order = np.argsort(bucket)
        groups = (
            order[start:end]
            for start, end in pairwise([*run_starts(bucket[order]), len(order)])
        )
        if rows := [
            {"bucket": bucket[idx[0]], **_pack(signatures[idx], owner_ids[idx])}
            for idx in groups
        ]:
            yield pa.RecordBatch.from_pylist(rows)


def _pack(signatures: np.ndarray, owner_ids: np.ndarray) -> dict[str, bytes]:
    signatures, owner_ids = _resolve_signature_owners(signatures, owner_ids)
    arrays = signatures[np.argsort(owner_ids)], *np.unique(
        owner_ids, return_counts=True
    )
    return {
        name: array.astype(dtype).tobytes()
        for (name, dtype), array in zip(_PACKET_DTYPES.items(), arrays, strict=True)
    }


def _count_private_subsets(packets: pa.Table) -> pa.Table:
    signatures, owner_ids, run_lengths = (
        utf8_bytes(packets[name].combine_chunks())[0].view(dtype)
        for name, dtype in _PACKET_DTYPES.items()
    )
    unique_owner_ids, owner_indices = np.unique(owner_ids, return_inverse=True)
    owner_indices = np.where(
        owner_ids == _SHARED_OWNER, _SHARED_OWNER, owner_indices
    ).astype(np.int32)
    _, owners = _resolve_signature_owners(
        signatures, np.repeat(owner_indices, run_lengths)
    )
    private_counts = np.bincount(
        owners[owners != _SHARED_OWNER], minlength=len(unique_owner_ids)
    )
    return pa.table({"holder": unique_owner_ids, "private": private_counts})


def _resolve_signature_owners(
    signatures: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct signature and its owner, or ``_SHARED_OWNER`` if it has several."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    owner_ids = owner_ids[order]
    starts = run_starts(signatures)
    min_owner = np.minimum.reduceat(owner_ids, starts)
    max_owner = np.maximum.reduceat(owner_ids, starts)
    return signatures[starts], np.where(
        min_owner == max_owner, min_owner, _SHARED_OWNER
    )
