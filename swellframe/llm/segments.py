"""Shingle sets and hash-space partitioning for the Jaccard join.

Sets of sizes l and s with similarity at least t differ in at most ``(l + s)(1 - t) / (1 + t)``
elements. If the shingle hash space is split into more segments than that, the two sets must match
exactly in at least one segment. Sets are comparable only under the same partitioning, so sizes are
grouped into *bands*, each with its own segment count. Bands are just wide enough that a set's
smaller matches fall in its own band or the next lower one, so each set is segmented at most twice.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from swellframe.llm.batches import (
    sizes_to_offsets,
    offsets_to_group_ids,
    run_starts,
    mix64,
    split_words,
)

_MAX_SET_SIZE = 2**31
_ODD_FACTOR = np.uint64(0xD6E8FEB86659FD93)


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets)
        ]


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments. A *subset* holds one set's shingles in one segment.

    ``owner``, ``segment``, ``signature`` and ``filled`` (non-empty) have one entry per subset.
    ``home`` (subset index) and ``term`` have one per shingle. A signature is a sum of terms, so
    subtracting a shingle's term gives the signature of the subset without that shingle.
    """

    owner: np.ndarray
    segment: np.ndarray
    signature: np.ndarray
    filled: np.ndarray
    home: np.ndarray
    term: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return the signature of each shingle's subset with that shingle removed."""
        return self.signature[self.home] - self.term


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` % over sets of ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent < 100:
            raise ValueError("width must be positive, and percent from 1 to 99")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's ASCII-lowercased shingles. Fewer than ``width`` words form one shingle."""
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(self.width, len(words))))
        return set(zip(*shifted, strict=False))

    def hashed_sets(self, texts: pa.Array) -> ShingleSets:
        """Compute the shingle sets of a batch of texts, with each shingle as a 64-bit hash."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        lengths = np.diff(words.offsets)
        words_left = np.repeat(words.offsets[1:], lengths) - np.arange(len(hashes))
        window_hashes = hashes
        for step in range(1, self.width):
            window_hashes = window_hashes * _ODD_FACTOR + np.roll(hashes, -step) * (
                words_left > step
            )
        counts = np.where(lengths, np.maximum(lengths - self.width + 1, 1), 0)
        sets = []
        for start, count in zip(words.offsets[:-1], counts, strict=True):
            sorted_hashes = np.sort(window_hashes[start : start + count])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        return ShingleSets(
            np.concatenate(sets),
            sizes_to_offsets([len(shingle_set) for shingle_set in sets]),
        )

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between two similar sets of these sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def segment_counts(self, sizes: np.ndarray, lower: bool) -> np.ndarray:
        """Return the number of segments for each set in its own band or the ``lower`` band.

        The count is 0 if the band cannot contain a match. Using 25% more segments than the
        pigeonhole principle requires makes it possible to skip those shared by many sets.
        """
        upper_bounds = self.band_tops(sizes, lower)
        counts = (
            self.max_difference(upper_bounds, self.largest_partner(upper_bounds)) + 1
        ) * 5 // 4 + 2
        return np.where(
            (sizes > 0) & (sizes <= self.largest_partner(upper_bounds)), counts, 0
        )

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set for each of ``sizes``."""
        return sizes * 100 // self.percent

    def band_tops(self, sizes: np.ndarray, lower: bool) -> np.ndarray:
        """Return the upper size bound of each set's own band or the ``lower`` band."""
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(self.largest_partner(upper_bounds[-1] + 1))
        return np.array(upper_bounds)[
            np.maximum(np.searchsorted(upper_bounds, sizes) - lower, 0)
        ]

    def cut(self, sets: ShingleSets, lower: bool) -> SegmentedSets:
        """Partition each set into the segments of its own band or the ``lower`` band."""
        sizes = sets.sizes()
        counts = self.segment_counts(sizes, lower)
        subset_offsets = sizes_to_offsets(counts)
        owner = offsets_to_group_ids(subset_offsets)
        segment = np.arange(len(owner)) - subset_offsets[owner]
        signature = mix64(self.band_tops(sizes, lower)[owner] << 32 | segment)

        hashes = sets.hashes[np.repeat(counts > 0, sizes)]
        sizes = np.where(counts > 0, sizes, 0)
        # Segments are hash ranges, so the shingles of each subset are contiguous.
        segment_indices = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
            counts, sizes
        ) >> 31
        subset_indices = np.repeat(subset_offsets[:-1], sizes) + segment_indices
        term = mix64(hashes)
        starts = run_starts(subset_indices)
        signature[subset_indices[starts]] += np.add.reduceat(term, starts)
        is_nonempty = np.zeros(len(owner), bool)
        is_nonempty[subset_indices[starts]] = True
        return SegmentedSets(
            owner, segment, signature, is_nonempty, subset_indices, term
        )
