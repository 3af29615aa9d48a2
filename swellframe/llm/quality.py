"""Line-level document quality scoring with a linear-chain conditional random field (CRF).

Line metrics cover length, character classes, repetition and terminal punctuation. The CRF labels
each line good or bad using its own metrics and the metrics and labels of the adjacent lines. A
document's quality score is the expected fraction of its characters that are in good lines.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.llm.batches import (
    is_first_in_group,
    group_sums,
    sizes_to_offsets,
    offsets_to_group_ids,
    run_starts,
    split_words,
    utf8_bytes,
    sanitize_text,
    with_computed_columns,
)
from swellframe.llm.crf import LinearChainCRF, Features, fit_crf
from swellframe.llm.tables import balanced_sample

_GOOD_LABEL = 1

# Each metric is scaled to [0, 1] and quantized into this many levels. One extra level represents
# the missing neighbour of a first or last line.
_N_LEVELS = 10
_N_METRICS = 14
_SLOTS_PER_LINE = 3 * _N_METRICS

_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "symbols": b"!?#$%&*+/<=>@[\\]^_`{|}~",
}
_SENTENCE_ENDS = b'.!?"'


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_documents: int = 4_000,
    lines_per_document: int = 40,
) -> LinearChainCRF:
    """Fit the CRF on a bounded sample of documents labelled 1 (good) or 0 (bad).

    Samples up to ``max_documents``, about half per class, and reweights them to match the original
    class distribution. Each contributes up to ``lines_per_document`` consecutive lines from a
    random offset, which inherit its label. Rows with a null ID, any other label or no text are
    ignored. If no rows remain, the model assigns every line a probability of 0.5.
    """
    labels_df = labels.select(
        labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")
    )
    sampled_labels = balanced_sample(
        labels_df.filter(F.col("label").isin(0, 1)), "label", ["id"], max_documents
    )
    texts = docs.select(
        docs[id_col].alias("id"), sanitize_text(docs[text_col]).alias("text")
    )
    texts = texts.join(F.broadcast(sampled_labels), "id")
    featurized = with_computed_columns(
        texts, texts["text"], _extract_slots_by_text, {"lines": "array<array<long>>"}
    )
    n_starts = F.greatest(F.size("lines") - lines_per_document + 1, F.lit(1))
    excerpt = F.slice("lines", F.pmod(F.hash("id"), n_starts) + 1, lines_per_document)
    sample = (
        featurized.select("id", "label", "label_rows", excerpt.alias("lines"))
        .orderBy(F.xxhash64("id", "lines"), "label")
        .limit(max_documents)
        .toArrow()
    )

    lines = sample["lines"].combine_chunks()
    offsets = sizes_to_offsets(pc.list_value_length(lines).to_numpy())
    slots = lines.flatten().flatten().to_numpy().reshape(-1, _SLOTS_PER_LINE)
    doc_labels = sample["label"].to_numpy()
    doc_idx = offsets_to_group_ids(offsets)
    raw_weights = sample["label_rows"].to_numpy() / np.bincount(doc_labels)[doc_labels]
    sample_weights = raw_weights * len(doc_labels) / max(raw_weights.sum(), 1)
    return fit_crf(
        _slots_to_features(slots),
        np.arange(len(slots)),
        is_first_in_group(offsets),
        doc_labels[doc_idx],
        shape=(2, _SLOTS_PER_LINE * (_N_LEVELS + 1)),
        importance=sample_weights[doc_idx],
        steps=100,
        rate=0.05,
    )


def score_quality(
    docs: DataFrame, model: LinearChainCRF, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores``, computed on the full text without a shuffle.

    ``line_scores`` holds the probability that each non-blank line is good. Null, empty and blank
    texts have no line scores and a score of 0. All rows are preserved, including duplicates, and
    existing columns with the same name as an output column are overwritten.
    """
    output_types = {"score": "double", "line_scores": "array<float>"}
    return with_computed_columns(
        docs, sanitize_text(docs[text_col]), partial(_score_batch, model), output_types
    )


def _score_batch(model: LinearChainCRF, texts: pa.Array) -> list[pa.Array]:
    slots, lengths, offsets = _featurize_lines(texts)
    line_scores = model.marginals(
        _slots_to_features(slots), np.arange(len(slots)), is_first_in_group(offsets)
    )[_GOOD_LABEL]
    doc_scores = group_sums(line_scores * lengths, offsets) / np.maximum(
        group_sums(lengths, offsets), 1
    )
    return [pa.array(doc_scores), pa.ListArray.from_arrays(offsets, line_scores)]


def _extract_slots_by_text(texts: pa.Array) -> list[pa.Array]:
    slots, _, offsets = _featurize_lines(texts)
    lines = pa.ListArray.from_arrays(
        np.arange(len(slots) + 1) * _SLOTS_PER_LINE, slots.ravel()
    )
    return [pa.ListArray.from_arrays(offsets, lines)]


def _slots_to_features(slots: np.ndarray) -> Features:
    return Features(
        np.repeat(np.arange(len(slots)), _SLOTS_PER_LINE), slots.ravel(), len(slots)
    )


def _featurize_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature slots and length of each non-blank line, and per-text line offsets."""
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.flatten())
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_nonblank)
    offsets = sizes_to_offsets(is_nonblank)[raw_lines.offsets.to_numpy()]
    lengths = pc.utf8_length(lines).to_numpy().astype(np.float64)

    line_levels = np.minimum(
        _compute_line_metrics(lines, lengths, offsets) * _N_LEVELS, _N_LEVELS - 1
    ).astype(np.int16)
    is_first_line = is_first_in_group(offsets)
    prev_levels = np.where(is_first_line, _N_LEVELS, np.roll(line_levels, 1, axis=1))
    next_levels = np.where(
        np.roll(is_first_line, -1), _N_LEVELS, np.roll(line_levels, -1, axis=1)
    )
    levels = np.vstack([line_levels, prev_levels, next_levels]).T
    return levels + np.arange(_SLOTS_PER_LINE) * (_N_LEVELS + 1), lengths, offsets


def _compute_line_metrics(
    lines: pa.Array, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute language-independent metrics, with one row per metric and one column per line."""
    vocabulary, codes, word_offsets = split_words(lines)
    data, byte_offsets = utf8_bytes(vocabulary)
    n_words = np.diff(word_offsets)
    line_idx = offsets_to_group_ids(word_offsets)

    def sum_per_line(vocab_values: np.ndarray) -> np.ndarray:
        return group_sums(vocab_values[codes], word_offsets)

    class_masks = (np.isin(data, list(chars)) for chars in _CHARACTER_CLASSES.values())
    class_counts = [group_sums(mask, byte_offsets) for mask in class_masks]
    word_bytes = np.diff(byte_offsets)
    line_word_keys = np.sort(line_idx << 32 | codes)
    n_distinct_words = np.bincount(
        line_word_keys[run_starts(line_word_keys)] >> 32, minlength=len(lines)
    )
    repeats_prev_word = (codes == np.roll(codes, 1)) & ~is_first_in_group(word_offsets)
    last_byte = data[byte_offsets[1:] - 1][codes[word_offsets[1:] - 1]]
    doc_line_keys = (
        offsets_to_group_ids(offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    _, inverse_idx, line_counts = np.unique(
        doc_line_keys, return_inverse=True, return_counts=True
    )
    return np.stack(
        [
            # The square root gives finer resolution to small fractions, which are the most common.
            *(np.sqrt(sum_per_line(counts) / lengths) for counts in class_counts),
            np.log2(lengths) / 12,
            np.log2(n_words) / 10,
            lengths / n_words / 16,
            sum_per_line(word_bytes <= 3) / n_words,
            sum_per_line(word_bytes >= 6) / n_words,
            sum_per_line(word_bytes == sum(class_counts[1:])) / n_words,
            n_distinct_words / n_words,
            group_sums(repeats_prev_word, word_offsets) / n_words,
            np.isin(last_byte, list(_SENTENCE_ENDS)),
            1 / line_counts[inverse_idx],
        ]
    )
