"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are affixes, byte n-grams and lexicon membership. Training texts are monolingual, so
chunks of them are concatenated into code-switched sequences to learn the transition weights between
languages. The forward-backward algorithm computes per-language probabilities for each word. A
document's predicted language is the one with the largest expected fraction of its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.llm.batches import (
    is_first_in_group,
    group_sums,
    offsets_to_group_ids,
    split_words,
    utf8_bytes,
    sanitize_text,
    with_computed_columns,
)
from swellframe.llm.crf import LinearChainCRF, Features, fit_crf
from swellframe.llm.tables import balanced_sample

UNDETERMINED = "und"

_HASH_BITS = 17
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_MIN_LEXICON_COUNT = 3
_WORDS_PER_RUN = 20
_RESULT_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "spans": "array<struct<first_word: long, n_words: long, lang: string>>",
}


@dataclass(frozen=True)
class Lexicon:
    """Frequent lowercase ``words`` and their membership matrix, ``listed[word, language]``."""

    words: pa.Array
    listed: np.ndarray

    def features(self, vocabulary: pa.Array, has_letter: np.ndarray) -> Features:
        """Extract features for distinct words. Words without letters get none and are neutral."""
        vocab_idx = np.flatnonzero(has_letter)
        lowercased = pc.utf8_lower(vocabulary.filter(has_letter))
        data, offsets = utf8_bytes(lowercased)
        byte_word_ids = offsets_to_group_ids(offsets)
        bytes_left = offsets[1:][byte_word_ids] - np.arange(len(data))
        is_word_start = is_first_in_group(offsets)
        ngrams = np.zeros(len(data), np.uint64)
        word_ids = []
        slots = []
        for n in range(1, _LONGEST_AFFIX + 1):
            ngrams = ngrams << np.uint64(8) | np.roll(data, 1 - n)
            masks = [is_word_start & (bytes_left >= n), bytes_left == n]
            masks += [bytes_left >= n] if n <= _LONGEST_NGRAM else []
            for feature_type, positions in enumerate(map(np.flatnonzero, masks)):
                hashes = (
                    ngrams[positions] | np.uint64(feature_type << 32)
                ) * _HASH_FACTOR
                slots.append((hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64))
                word_ids.append(byte_word_ids[positions])
        lexicon_idx = pc.index_in(lowercased, self.words).fill_null(-1).to_numpy()
        known_word_ids = np.flatnonzero(lexicon_idx >= 0)
        match_idx, language_idx = np.nonzero(self.listed[lexicon_idx[known_word_ids]])
        return Features(
            vocab_idx[np.concatenate([*word_ids, known_word_ids[match_idx]])],
            np.concatenate([*slots, 2**_HASH_BITS + language_idx]),
            len(vocabulary),
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted tagger whose size is bounded by the language count and the training sample limit."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    chain: LinearChainCRF

    def tag(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the ``identify_language`` output columns for a batch of texts."""
        vocabulary, codes, offsets = split_words(texts)
        has_letter = _has_letter(vocabulary)
        is_first_word = is_first_in_group(offsets)
        features = self.lexicon.features(vocabulary, has_letter)
        marginals = self.chain.marginals(features, codes, is_first_word)

        expected_counts = group_sums(marginals * has_letter[codes], offsets)
        word_counts = expected_counts.sum(axis=0)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        predicted = lang_names.take(
            np.where(
                word_counts > 0, expected_counts.argmax(axis=0), len(self.languages)
            )
        )
        top_fraction = expected_counts.max(axis=0) / np.maximum(word_counts, 1e-9)
        score = pc.if_else(pc.equal(predicted, UNDETERMINED), 0.0, top_fraction)

        labels = marginals.argmax(axis=0)
        span_starts = np.flatnonzero(is_first_word | (labels != np.roll(labels, 1)))
        span_offsets = np.searchsorted(span_starts, offsets)
        span_fields = {
            "first_word": span_starts - offsets[offsets_to_group_ids(span_offsets)],
            "n_words": np.diff(span_starts, append=len(codes)),
            "lang": lang_names.take(labels[span_starts]),
        }
        spans = pa.StructArray.from_arrays(
            list(span_fields.values()), list(span_fields)
        )
        return [predicted, score, pa.ListArray.from_arrays(span_offsets, spans)]


def fit_language_tagger(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 1_500,
    chunks_per_document: int = 4,
) -> LanguageTagger:
    """Fit a tagger on a bounded sample that is roughly balanced across languages.

    Samples up to ``max_documents`` distinct texts. Each contributes up to ``chunks_per_document``
    chunks of 20 words, spread over its full length. Rows with a null language or no letters are
    ignored. If no rows remain, the model predicts ``und`` for every text.
    """
    labelled = docs.select(
        sanitize_text(docs[text_col]).alias("text"), docs[lang_col].alias("lang")
    )
    sample = balanced_sample(labelled, "lang", ["text"], max_documents)
    stride = F.greatest(
        F.ceil(F.size("words") / chunks_per_document), F.lit(_WORDS_PER_RUN)
    )
    chunk_start = F.explode(F.sequence(F.lit(1), F.size("words"), stride.cast("int")))
    chunks = (
        sample.select("lang", F.split("text", r"\s+").alias("words"))
        .withColumn("start", chunk_start)
        .select(
            "lang",
            F.array_join(F.slice("words", "start", _WORDS_PER_RUN), " ").alias("run"),
        )
        .filter(F.col("run").rlike(r"\p{L}"))
        .withColumn("order", F.xxhash64("run", "lang"))
        .toArrow()
        .sort_by("order")
    )
    languages = tuple(sorted(set(chunks["lang"].to_pylist()))) or (UNDETERMINED,)
    vocabulary, codes, offsets = split_words(chunks["run"].combine_chunks())
    labels = pc.index_in(chunks["lang"], pa.array(languages)).to_numpy()[
        offsets_to_group_ids(offsets)
    ]

    lowercased = pc.utf8_lower(vocabulary).dictionary_encode()
    counts = np.zeros((len(lowercased.dictionary), len(languages)), np.int64)
    np.add.at(counts, (lowercased.indices.to_numpy()[codes], labels), 1)
    in_lexicon = counts >= _MIN_LEXICON_COUNT
    lexicon = Lexicon(
        lowercased.dictionary.filter(in_lexicon.any(axis=1)),
        in_lexicon[in_lexicon.any(axis=1)],
    )

    # Treat the randomly ordered chunks as a single code-switched sequence.
    is_first_word = np.arange(len(codes)) == 0
    features = lexicon.features(vocabulary, _has_letter(vocabulary))
    shape = len(languages), 2**_HASH_BITS + len(languages)
    return LanguageTagger(
        languages, lexicon, fit_crf(features, codes, is_first_word, labels, shape)
    )


def identify_language(
    docs: DataFrame, tagger: LanguageTagger, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``, computed on the full text without a shuffle.

    The score is the expected fraction of words in the predicted language, counting only words that
    contain a letter. Ties go to the language whose name sorts first. Spans are runs of consecutive
    words with the same most likely language, with zero-based word indices. Texts that are null or
    have no letters get ``und`` and a score of 0. All rows are preserved, including duplicates, and
    existing columns with the same name as an output column are overwritten.
    """
    return with_computed_columns(
        docs, sanitize_text(docs[text_col]), tagger.tag, _RESULT_TYPES
    )


def filter_by_language_score(
    docs: DataFrame,
    tagger: LanguageTagger,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows whose predicted language scores at least ``min_score``.

    Texts that are null or have no letters are always dropped. If the model has learnt no languages,
    it has no basis for filtering, so all other rows are kept.
    """
    if tagger.languages == (UNDETERMINED,):
        return docs.filter(docs[text_col].rlike(r"\p{L}"))
    nested_docs = docs.select(F.struct("*").alias("doc"))
    tagged = identify_language(nested_docs, tagger, f"doc.{text_col}")
    meets_threshold = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= min_score
    )
    return tagged.filter(meets_threshold).select("doc.*")


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
