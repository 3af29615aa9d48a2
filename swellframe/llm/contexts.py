"""Smooth, score and prune the contexts at one depth of a suffix tree.

Each step joins tables of packed ``sequence_dtype`` rows bucket by bucket, then hash-partitions its
output by the next step's join key. The largest group is one context with its frequent next words,
so group size is bounded by the vocabulary size.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swellframe.llm.packets import (
    select_packet_table,
    cogroup_by_bucket,
    unpack_numbers,
)
from swellframe.llm.word_sequences import (
    CONTEXT,
    SUFFIX,
    partition_by_hash,
    find_first_indices,
    sequence_dtype,
    with_values,
)


class ContextLevel(NamedTuple):
    """Contexts of length ``words``, stored in tables with ``n_buckets`` buckets."""

    words: int
    n_buckets: int

    def judge(
        self,
        ngrams_df: DataFrame,
        lower_order_df: DataFrame,
        prior: float,
        penalty: float,
    ) -> DataFrame:
        """Smooth n-gram probabilities with lower-order ones and score each context's divergence.

        A context has an explicit probability for each frequent next word. All other words back off
        to its suffix's probabilities, scaled to fill the remaining probability mass. ``penalty`` is
        in nats per explicit probability.

        Returns:
            Four tables packed into one DataFrame: ``sequences`` with their probabilities;
            ``contexts`` with their log10 backoff weights; the ``diverging`` contexts, whose
            divergence exceeds the penalty; and ``extensions`` with the log10 gain from using the
            explicit probability instead of backing off.
        """

        def join_lower_order(*inputs: pa.Array) -> list[pa.RecordBatch]:
            ngrams, lower_order = self._unpacked(inputs)
            suffix_prob = lower_order["value"][
                find_first_indices(ngrams["ids"][SUFFIX], lower_order["ids"])
            ]
            return [
                partition_by_hash(
                    with_values(ngrams, suffix_prob), self.n_buckets, CONTEXT
                )
            ]

        def smooth(*inputs: pa.Array) -> list[pa.RecordBatch]:
            ngrams, lower_order = self._unpacked(inputs)
            context_indices, group_ids = np.unique(
                find_first_indices(ngrams["ids"][CONTEXT], lower_order["ids"]),
                return_inverse=True,
            )
            count = ngrams["count"]
            suffix_prob = ngrams["value"]
            context_count = lower_order["count"][context_indices]
            smoothed_prob = (count + prior * suffix_prob) / (
                context_count[group_ids] + prior
            )
            remaining_count = context_count - np.bincount(group_ids, count)
            remaining_suffix_mass = np.maximum(
                1 - np.bincount(group_ids, suffix_prob), np.spacing(1.0)
            )
            backoff_weight = (remaining_count / remaining_suffix_mass + prior) / (
                context_count + prior
            )
            divergence = np.bincount(
                group_ids, count * np.log(smoothed_prob / suffix_prob)
            )
            is_diverging = divergence + remaining_count * np.log(
                backoff_weight
            ) > penalty * np.bincount(group_ids)
            contexts = with_values(
                lower_order.take(context_indices), np.log10(backoff_weight)
            )
            log_gain = (
                np.log10(smoothed_prob / suffix_prob) - contexts["value"][group_ids]
            )
            return [
                partition_by_hash(with_values(ngrams, smoothed_prob), self.n_buckets),
                partition_by_hash(contexts, self.n_buckets),
                partition_by_hash(contexts.compress(is_diverging), self.n_buckets),
                partition_by_hash(
                    with_values(ngrams, log_gain), self.n_buckets, CONTEXT
                ),
            ]

        output_names = ["sequences", "contexts", "diverging", "extensions"]
        return cogroup_by_bucket(
            [
                cogroup_by_bucket([ngrams_df, lower_order_df], join_lower_order),
                lower_order_df,
            ],
            smooth,
            output_names,
        )

    def prune(self, scored_df: DataFrame, required_suffixes_df: DataFrame) -> DataFrame:
        """Keep diverging contexts and those required as suffixes of longer states.

        Returns:
            Three tables packed into one DataFrame: the retained ``states``, their ``extensions``
            and their ``suffixes``.
        """

        def prune_bucket(
            packed_extensions: pa.Array,
            packed_contexts: pa.Array,
            packed_retained: pa.Array,
        ) -> list[pa.RecordBatch]:
            extensions, contexts = self._unpacked([packed_extensions, packed_contexts])
            retained_ids = unpack_numbers(packed_retained, contexts.dtype)["ids"]
            states = contexts.compress(
                find_first_indices(contexts["ids"], retained_ids) >= 0
            )
            extensions = extensions.compress(
                find_first_indices(extensions["ids"][CONTEXT], states["ids"]) >= 0
            )
            suffixes = np.zeros(len(states), sequence_dtype(self.words - 1))
            suffixes["ids"] = states["ids"][SUFFIX]
            return [
                partition_by_hash(rows, self.n_buckets)
                for rows in (states, extensions, suffixes)
            ]

        inputs = [
            select_packet_table(scored_df, name)
            for name in ("extensions", "contexts", "diverging")
        ]
        inputs[-1] = inputs[-1].union(required_suffixes_df)
        return cogroup_by_bucket(
            inputs, prune_bucket, ["states", "extensions", "suffixes"]
        )

    def _unpacked(self, inputs: Sequence[pa.Array]) -> list[np.ndarray]:
        """Unpack two cogroup inputs: n-grams (context plus next word) and contexts."""
        dtypes = sequence_dtype(self.words + 1), sequence_dtype(self.words)
        return [
            unpack_numbers(packed, dtype)
            for packed, dtype in zip(inputs, dtypes, strict=True)
        ]
