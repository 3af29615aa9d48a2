"""Score text with a probabilistic suffix tree, a variable-order word-level language model.

The construction follows Ron, Singer and Tishby, "The Power of Amnesia" (Machine Learning 25, 1996).
Contexts are extended one word at a time while they remain frequent. A context is retained, along
with all its suffixes, if its next-word distribution diverges enough from that of its suffix. Each
token is predicted from the longest retained context that precedes it.

The root is the add-one smoothed unigram distribution. The tree grows with the corpus, so counting,
smoothing and pruning run on distributed tables, using the keys defined in ``word_sequences``.

A token's log probability is its root log probability plus the delta of each preceding retained
context over its suffix. A text's score is therefore a sum of weights, one per word sequence.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellframe.llm.batches import (
    offsets_to_group_ids,
    utf8_bytes,
    sanitize_text,
    with_computed_columns,
)
from swellframe.llm.contexts import ContextLevel
from swellframe.llm.packets import (
    PACKET_SCHEMA,
    lookup_join,
    attach_to_first_row,
    pack,
    select_packet_table,
    to_structured_array,
    unpack_numbers,
)
from swellframe.llm.tables import stored, stored_meanwhile
from swellframe.llm.vocabulary import ID_DTYPE, count_tokens, encoding, tokenize_texts
from swellframe.llm.word_sequences import (
    BloomFilter,
    decode_keys,
    encode_keys,
    count_sequences,
    partition_by_hash,
    find_first_indices,
    build_key_filter,
    hash_keys,
    preceded,
    unpack_batches,
    sequence_dtype,
    build_sequence_rows,
    count_duplicates,
    with_values,
)
from swellframe.session import session_settings

# Limits on the tokens and weights copied to each task. The rest are joined; scores are unaffected.
ALPHABET_SIZE = 50_000
MAX_HEAD_ROWS = 500_000

# Target bucket sizes, which determine the number of buckets.
_TEXT_BYTES_PER_BUCKET = 8 << 20
_WEIGHTS_PER_BUCKET = 200_000

# Buckets of sequence counts per task. A task's frequent sequences form a single bucket.
_BUCKETS_PER_TASK = 4

# Score contribution of joined sequences to a text. ``place`` is the text's index in its slice.
_GAIN_DTYPE = np.dtype([("place", "i4"), ("weight", "f8")])

# Packets are unique, so dictionary encoding is useless, and higher compression levels save little.
_PARQUET_SETTINGS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


class SuffixTree(NamedTuple):
    """A fitted probabilistic suffix tree.

    Attributes:
        n_tokens: The number of training tokens.
        root_total: The root distribution's denominator: ``n_tokens`` + vocabulary size + 1.
        max_depth: The maximum context length in words.
        vocabulary: Every training ``token`` with its ``count`` and the ``id`` used in keys.
        alphabet: The most frequent vocabulary entries.
        states: Every retained ``context``, its count (``seen``), and its backoff weight
            (``log_rest``), added to the suffix's log10 probability for words with no explicit one.
        weights: Packets, by ``length``, of all states and their frequent extensions. Each value is
            the amount one occurrence adds to the root score. A sequence may appear in both roles.
    """

    n_tokens: int
    root_total: int
    max_depth: int
    vocabulary: DataFrame
    alphabet: pa.Table
    states: DataFrame
    weights: DataFrame


class _FrequentWeights(NamedTuple):
    """Weights of the most frequent sequences of one length. ``ids`` has one column per sequence."""

    hashes: pd.Index
    ids: np.ndarray
    weights: np.ndarray


def fit_suffix_tree(
    docs: DataFrame,
    text_col: str = "text",
    max_depth: int = 4,
    min_count: int = 3,
    prior_tokens: float = 10.0,
    strictness: float = 1.0,
) -> SuffixTree:
    """Fit a suffix tree on all tokens in the corpus.

    Null text is treated as empty and contributes one end token. Duplicate rows are all counted. With
    empty input, every token maps to the unknown token and has probability 1.

    Args:
        max_depth: The maximum context length in words.
        min_count: The minimum count for a word sequence to be frequent, regardless of corpus size.
        prior_tokens: The pseudocount used to smooth a context's distribution toward its suffix's.
        strictness: A multiplier on the divergence threshold for retaining a context; 1 is the
            Bayesian information criterion.
    """
    spark = docs.sparkSession
    depths = range(1, max_depth + 1)
    token_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with session_settings(spark, _PARQUET_SETTINGS), ExitStack() as stack:

        def materialize_temp(rows: DataFrame, purpose: str) -> DataFrame:
            return stack.enter_context(stored_meanwhile(rows, purpose))

        with stored_meanwhile(
            tokenize_texts(_prepare_texts(docs, text_col), token_buckets), "split"
        ) as tokenized:
            n_buckets, n_tasks = _get_bucket_and_task_counts(tokenized)
            stack.enter_context(_scale_shuffle_partitions(spark, n_tasks))
            vocabulary = stored(
                count_tokens(tokenized, token_buckets, min_count), "vocabulary"
            )
            words = vocabulary.where("id > 0")
            with encoding(tokenized, words, token_buckets) as encoded:
                texts = materialize_temp(encoded.select("ids"), "ids")
        n_tokens, n_distinct = vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        root_total = n_tokens + n_distinct + 1
        penalty = strictness * math.log(max(n_tokens, 1)) / 2

        level, scored_levels = (
            words.mapInArrow(
                partial(_pack_unigram_probabilities, root_total, n_tasks), PACKET_SCHEMA
            ),
            {},
        )
        for depth in depths:
            # Unigrams need no filter because a token's ID already indicates whether it is frequent.
            key_filter = (
                build_key_filter(level.withColumn("length", F.lit(depth)))
                if depth > 1
                else None
            )
            sequence_counts = count_sequences(
                texts, depth + 1, key_filter, min_count, n_buckets, n_tasks
            )
            smoothed = ContextLevel(depth, n_tasks).judge(
                sequence_counts, level, prior_tokens, penalty
            )
            scored_levels[depth] = materialize_temp(smoothed, "sequences")
            level = select_packet_table(scored_levels[depth], "sequences")

        required_suffixes = level.limit(0)
        states = extensions = required_suffixes.withColumn("length", F.lit(0))
        for depth in reversed(depths):
            pruned = stored(
                ContextLevel(depth, n_tasks).prune(
                    scored_levels[depth], required_suffixes
                ),
                "weights",
            )
            states = states.union(
                select_packet_table(pruned, "states").select("*", F.lit(depth))
            )
            new_extensions = select_packet_table(pruned, "extensions").select(
                "*", F.lit(depth + 1)
            )
            extensions, required_suffixes = extensions.union(
                new_extensions
            ), select_packet_table(pruned, "suffixes")

    alphabet = (
        words.orderBy(F.desc("count")).limit(ALPHABET_SIZE).toArrow().combine_chunks()
    )
    unpacked_states = states.mapInArrow(
        _unpack_states, "context binary, seen long, log_rest double"
    )
    weights = states.union(extensions)
    return SuffixTree(
        n_tokens, root_total, max_depth, vocabulary, alphabet, unpacked_states, weights
    )


def score_texts(
    docs: DataFrame, tree: SuffixTree, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score the full text of each document.

    The most frequent sequences are scored map-side. Any others that may be in the tree are joined
    with its weights, so sequences that were hot in training do not skew the join.

    Null text is treated as empty and scored on its end token. IDs may be null or duplicated; rows
    with the same ID and text produce one result. Other columns are ignored.

    Returns:
        ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``score``, the
        log10 probability of the text; and ``base_score``, its score under the root distribution.
    """
    spark = docs.sparkSession
    texts = _prepare_texts(docs, text_col, docs[id_col].alias("doc_id")).withColumn(
        "check", F.hash("text")
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    token_buckets = max(tree.vocabulary.count() // _WEIGHTS_PER_BUCKET, n_partitions)
    frequent_weights, n_weights = _collect_frequent_weights(tree)
    column_types = {
        "common": "double",
        "slice": "binary",
        "place": "long",
        "rare": f"array<struct<{PACKET_SCHEMA}>>",
    }

    with session_settings(
        spark, _PARQUET_SETTINGS
    ), ExitStack() as stack, ExitStack() as ids_stack:
        with stored_meanwhile(
            tokenize_texts(texts, token_buckets, tree.alphabet), "split"
        ) as tokenized:
            _, n_tasks = _get_bucket_and_task_counts(tokenized)
            n_buckets = max(
                n_weights // len(frequent_weights) // _WEIGHTS_PER_BUCKET, n_tasks
            )
            stack.enter_context(_scale_shuffle_partitions(spark, n_buckets))
            with encoding(tokenized, tree.vocabulary, token_buckets) as encoded:
                encoded = ids_stack.enter_context(stored_meanwhile(encoded, "ids"))
        score_batch = partial(
            _score_locally, frequent_weights, build_key_filter(tree.weights), n_buckets
        )
        scored = stored(
            with_computed_columns(
                encoded, F.col("ids"), score_batch, column_types
            ).drop("ids"),
            "scores",
        )
        ids_stack.close()

        weights = tree.weights.mapInArrow(
            partial(_partition_weights, n_buckets), PACKET_SCHEMA
        )
        gains = lookup_join(
            scored.select("slice", F.inline("rare")), weights, _match_weights
        ).groupBy("slice")
        totals = gains.applyInArrow(_sum_gains, "slice binary, place long, gain double")
        totals = stored(totals, "gains")

    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(tree.root_total)
    return (
        scored.join(totals.hint("merge"), ["slice", "place"], "left")
        .groupBy("doc_id", "check")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.max("n_known").alias("n_known"),
            F.max(base_score).alias("base_score"),
            F.max(base_score + F.col("common") + F.coalesce("gain", F.lit(0))).alias(
                "score"
            ),
        )
        .drop("check")
    )


def _prepare_texts(docs: DataFrame, text_col: str, *extra_cols: Column) -> DataFrame:
    text = docs[text_col]
    return docs.select(
        *extra_cols,
        sanitize_text(text).alias("text"),
        F.octet_length(text).alias("size"),
    )


def _get_bucket_and_task_counts(tokenized: DataFrame) -> tuple[int, int]:
    (n_bytes,) = tokenized.select(F.sum("size")).first()
    n_buckets = (n_bytes or 0) // _TEXT_BYTES_PER_BUCKET + 1
    return n_buckets, math.ceil(n_buckets / _BUCKETS_PER_TASK)


def _scale_shuffle_partitions(
    spark: SparkSession, n_tasks: int
) -> AbstractContextManager[None]:
    """Scale shuffle partitions with the input to bound task size, using at least one per core."""
    n_partitions = max(n_tasks, spark.sparkContext.defaultParallelism)
    return session_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})


def _pack_unigram_probabilities(
    root_total: int, n_buckets: int, words: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in words:
        rows = build_sequence_rows(
            batch["id"].to_numpy()[:, None], batch["count"].to_numpy()
        )
        yield partition_by_hash(
            with_values(rows, (rows["count"] + 1) / root_total), n_buckets
        )


def _unpack_states(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in unpack_batches(packets):
        keys = encode_keys(rows["ids"]).cast(pa.binary())
        counts = rows["count"].copy()
        log_backoff = rows["value"].copy()
        yield pa.record_batch(
            {"context": keys, "seen": counts, "log_rest": log_backoff}
        )


def _partition_weights(
    n_buckets: int, packets: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in unpack_batches(packets):
        yield _prefix_buckets_with_length(
            rows["ids"].shape[1], partition_by_hash(rows, n_buckets)
        )


def _prefix_buckets_with_length(length: int, packets: pa.RecordBatch) -> pa.RecordBatch:
    """Store ``length`` in the upper 32 bits of the bucket IDs so each length has its own buckets."""
    return packets.set_column(
        0, "bucket", pa.array(length << 32 | packets["bucket"].to_numpy())
    )


def _match_weights(
    rare: pa.RecordBatch, weights: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Look up sequence weights and sum the score contributions per packet and text."""
    length = rare["bucket"][0].as_py() >> 32
    occurrences = decode_keys(rare["numbers"], length + 2)
    ids, sequence_weights = _sum_weights_by_sequence(
        unpack_numbers(weights["numbers"], sequence_dtype(length))
    )
    weight_indices = find_first_indices(occurrences[:, :length], ids)
    matches = np.flatnonzero(weight_indices >= 0)
    packet_indices = offsets_to_group_ids(
        utf8_bytes(rare["numbers"])[1] // occurrences[0].nbytes
    )[matches]
    text_indices = occurrences[matches, length]
    counts = occurrences[matches, length + 1]
    group_ids, group_keys = pd.factorize(packet_indices << 32 | text_indices)
    gains = np.bincount(group_ids, counts * sequence_weights[weight_indices[matches]])
    return (
        to_structured_array(_GAIN_DTYPE, group_keys & 0xFFFFFFFF, gains),
        group_keys >> 32,
    )


def _sum_weights_by_sequence(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct sequence's token IDs and the sum of its state and extension weights."""
    keys = encode_keys(weights["ids"]).dictionary_encode()
    sums = np.bincount(keys.indices.to_numpy(), weights["value"])
    return decode_keys(keys.dictionary, weights["ids"].shape[1]), sums


def _sum_gains(packets: pa.Table) -> pa.Table:
    """Sum the score contributions from all buckets for each text in one slice."""
    gains = unpack_numbers(packets["numbers"].combine_chunks(), _GAIN_DTYPE)
    totals = np.bincount(gains["place"], gains["weight"])
    text_keys = {
        "slice": pa.repeat(packets["slice"][0], len(totals)),
        "place": np.arange(len(totals)),
    }
    return pa.table({**text_keys, "gain": totals})


def _collect_frequent_weights(tree: SuffixTree) -> tuple[list[_FrequentWeights], int]:
    """Collect the most frequent sequences' weights by length, and the total number of weights."""

    def build_count_histogram(
        packets: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in unpack_batches(packets):
            counts, frequencies = np.unique(rows["count"], return_counts=True)
            yield pa.record_batch({"count": counts, "n": frequencies})

    histogram = tree.weights.mapInArrow(
        build_count_histogram, "count long, n long"
    ).groupBy("count")
    histogram = (
        histogram.agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    cumulative_rows = np.cumsum(histogram["n"].to_numpy())
    count_threshold = (
        histogram["count"].to_numpy()[cumulative_rows > MAX_HEAD_ROWS].max(initial=0)
    )

    def filter_frequent(packets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in unpack_batches(packets):
            frequent_rows = rows.compress(rows["count"] > count_threshold)
            yield pa.record_batch(
                {"length": [rows["ids"].shape[1]], "rows": [frequent_rows.tobytes()]}
            )

    collected = tree.weights.mapInArrow(
        filter_frequent, "length long, rows binary"
    ).collect()
    frequent_weights = []
    for length in range(1, tree.max_depth + 2):
        packed = b"".join(row.rows for row in collected if row.length == length)
        ids, weights = _sum_weights_by_sequence(
            np.frombuffer(packed, sequence_dtype(length))
        )
        # On a hash collision, keep the first key. The others fall back to the join.
        hashes, first_indices = np.unique(hash_keys(ids), return_index=True)
        frequent_weights.append(
            _FrequentWeights(
                pd.Index(hashes), ids[first_indices].T.copy(), weights[first_indices]
            )
        )
    return frequent_weights, int(cumulative_rows.max(initial=0))


def _score_locally(
    heads: list[_FrequentWeights], known: BloomFilter, n_buckets: int, texts: pa.Array
) -> list[pa.Array]:
    """Return each encoded text's partial score from ``heads``, its slice ID and its index in the slice.

    Packets for all of the slice's sequences that need a join are attached to the first text. Each
    entry holds the token IDs, the text index, and the number of occurrences in that text.
    """
    packed, offsets = utf8_bytes(texts)
    ids = packed.view(ID_DTYPE)
    token_to_text = offsets_to_group_ids(offsets // ID_DTYPE.itemsize)
    ends = np.arange(len(ids))
    hashes = np.zeros(len(ids), np.uint64)
    local_scores, packets = np.zeros(len(texts)), []
    for length, lookup in enumerate(heads, start=1):
        first_ids = ids.take(ends - (length - 1))
        hashes = preceded(hashes, first_ids)
        candidates = np.flatnonzero((first_ids > 0) & known.passes(hashes))
        candidate_ends, candidate_hashes = ends.take(candidates), hashes.take(
            candidates
        )
        columns, text_indices = [
            ids.take(candidate_ends - lag) for lag in reversed(range(length))
        ], token_to_text.take(candidate_ends)

        rows = lookup.hashes.get_indexer(candidate_hashes)
        in_lookup = rows >= 0
        if in_lookup.any():
            for lookup_ids, column in zip(lookup.ids, columns, strict=True):
                in_lookup &= lookup_ids.take(rows) == column
            local_scores += np.bincount(
                text_indices,
                np.where(in_lookup, lookup.weights.take(rows), 0),
                len(texts),
            )

        rare = np.flatnonzero(~in_lookup)
        occurrences = count_duplicates(
            candidate_hashes.take(rare),
            [col.take(rare) for col in (*columns, text_indices)],
        )
        packets.append(
            _prefix_buckets_with_length(length, pack(*occurrences, n_buckets))
        )

        # If a sequence has a weight, so does its suffix, unless the suffix is a single token.
        extendable = candidates if length > 1 else np.flatnonzero(first_ids)
        ends = ends.take(extendable)
        hashes = hashes.take(extendable)

    return [
        pa.array(local_scores),
        pa.repeat(uuid.uuid4().bytes, len(texts)),
        pa.array(np.arange(len(texts))),
        attach_to_first_row(pa.concat_batches(packets), len(texts)),
    ]
