"""Tests for the suffix tree against a reference implementation and as a probability model."""

import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from swellframe.llm.queries import text_likelihoods
from swellframe.llm.suffix_tree import fit_suffix_tree, score_texts
from swellframe.session import session_settings
from tests.llm.corpus import create_df, generate_text, collect_sorted_tuples, words
from tests.stages import stages_run


def tokens(text):
    return (*(text or "").encode().lower().split(), b"")


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the model, using the default parameters."""

    def __init__(self, texts):
        self.counts = Counter(
            doc_tokens[start : start + n]
            for doc_tokens in map(tokens, texts)
            for n in range(1, 6)
            for start in range(len(doc_tokens) - n + 1)
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(len(tokens(text)) for text in texts)
        self.next = {}
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= 3:
                self.next.setdefault(ngram[:-1], {})[ngram[-1]] = count
        self.probability = cache(self._probability)
        penalty = math.log(self.total) / 2
        selected = [s for s in self.next if self._gain(s) > len(self.next[s]) * penalty]
        self.states = {
            context[start:] for context in selected for start in range(len(context) + 1)
        }

    def _probability(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / (self.total + len(self.words) + 1)
        backoff_prob = self.probability(context[1:], word)
        next_counts = self.next[context]
        if word in next_counts:
            return (next_counts[word] + 10 * backoff_prob) / (self.counts[context] + 10)
        remaining_mass = [
            1 - sum(self.probability(s, w) for w in next_counts)
            for s in (context, context[1:])
        ]
        return backoff_prob * remaining_mass[0] / remaining_mass[1]

    def _gain(self, context):
        return sum(
            count
            * math.log(
                self.probability(context, word) / self.probability(context[1:], word)
            )
            for word in self.words
            if (count := self.counts[*context, word])
        )

    def row(self, text):
        doc_tokens = tokens(text)
        states = [
            next(
                s
                for n in range(min(i, 4), -1, -1)
                if (s := doc_tokens[i - n : i]) in self.states
            )
            for i in range(len(doc_tokens))
        ]
        return (
            len(doc_tokens),
            sum((word,) in self.counts for word in doc_tokens),
            sum(math.log10(self.probability((), word)) for word in doc_tokens),
            sum(
                math.log10(self.probability(*step))
                for step in zip(states, doc_tokens, strict=True)
            ),
        )


def generate_phrases(seed, count):
    """Generate text in which the word after 'the' depends on the word three positions earlier."""
    rng = random.Random(seed)
    phrases = ["Waves hit the reef", "boards hit the sand", "wind", "rain", "sun", "É"]
    return " ".join(rng.choices([*phrases, generate_text(seed, 1)], k=count))


def test_scores_match_reference_implementation(spark):
    train_texts = [generate_phrases(seed, 12) for seed in range(150)] + [
        None,
        "",
        generate_phrases(0, 12),
    ]
    rows = [(n, generate_phrases(n, 9)) for n in range(140, 160)] + [
        (1, None),
        (2, " "),
        (None, "é sun"),
    ]
    rows += [(3, generate_phrases(3, 40_000)), (140, "another text with a used id")]
    tree = fit_suffix_tree(create_df(spark, enumerate(train_texts)))
    reference = ReferenceSuffixTree(train_texts)

    assert (b"waves", b"hit", b"the") in reference.states and (
        b"sun",
        b"wind",
    ) not in reference.states
    for state in reference.states:
        probabilities = [
            reference.probability(state, word)
            for word in [*reference.words, b"unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)
    assert tree.n_tokens == reference.total
    assert tree.states.count() == len(reference.states) - 1
    expected = sorted(
        ((doc_id, *reference.row(text)) for doc_id, text in rows), key=repr
    )
    actual = collect_sorted_tuples(score_texts(create_df(spark, rows + rows[:2]), tree))
    assert actual == [pytest.approx(row) for row in expected]


def test_learns_rare_phrase_in_large_corpus(spark):
    train_texts = ["wind " * 10_000] * 310 + ["kelp tangles fins"] * 3
    rows = [(1, "kelp tangles fins"), (2, "fins tangles kelp")]
    tree = fit_suffix_tree(create_df(spark, enumerate(train_texts)))
    reference = ReferenceSuffixTree(train_texts)

    assert tree.n_tokens > 3_000_000 and (b"kelp",) in reference.states
    actual = collect_sorted_tuples(score_texts(create_df(spark, rows), tree))
    assert actual == [
        pytest.approx((doc_id, *reference.row(text))) for doc_id, text in rows
    ]


@pytest.mark.parametrize("head_rows", [0, 20])
def test_scores_do_not_depend_on_per_task_size_limits(spark, monkeypatch, head_rows):
    monkeypatch.setattr("swellframe.llm.suffix_tree.MAX_HEAD_ROWS", head_rows)
    monkeypatch.setattr("swellframe.llm.suffix_tree.ALPHABET_SIZE", 3)
    monkeypatch.setattr("swellframe.llm.word_sequences.MAX_FILTER_CELLS", 1)
    key_like_text = '! " # !! !wind'
    train_texts = [generate_phrases(seed, 12) for seed in range(150)] + [
        key_like_text
    ] * 4
    rows = [(n, generate_phrases(n, 9)) for n in range(140, 160)] + [
        (160, key_like_text),
        (161, None),
    ]
    tree = fit_suffix_tree(create_df(spark, enumerate(train_texts)))
    reference = ReferenceSuffixTree(train_texts)

    assert tree.states.count() == len(reference.states) - 1
    actual = collect_sorted_tuples(score_texts(create_df(spark, rows + rows[:2]), tree))
    assert actual == [
        pytest.approx((doc_id, *reference.row(text))) for doc_id, text in rows
    ]


def test_scores_do_not_depend_on_bucket_count(spark, monkeypatch):
    monkeypatch.setattr("swellframe.llm.suffix_tree.MAX_HEAD_ROWS", 0)
    monkeypatch.setattr("swellframe.llm.suffix_tree._TEXT_BYTES_PER_BUCKET", 1_000)
    monkeypatch.setattr("swellframe.llm.suffix_tree._WEIGHTS_PER_BUCKET", 5)
    train_texts = [generate_phrases(seed, 12) for seed in range(150)]
    rows = [(n, generate_phrases(n, 9)) for n in range(140, 160)] + [(160, None)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        tree = fit_suffix_tree(create_df(spark, enumerate(train_texts)))
        reference = ReferenceSuffixTree(train_texts)
        actual = collect_sorted_tuples(score_texts(create_df(spark, rows), tree))
    assert actual == [
        pytest.approx((doc_id, *reference.row(text))) for doc_id, text in rows
    ]


def test_counting_does_not_shuffle_one_row_per_ngram(spark):
    rng = random.Random(1)
    vocabulary = words(1, 1_000)
    texts = [" ".join(rng.choices(vocabulary, k=1_000)) for _ in range(50)]
    with stages_run(spark) as stages:
        fit_suffix_tree(create_df(spark, enumerate(texts)), max_depth=1)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 5_000


def test_weighting_does_not_shuffle_one_row_per_frequent_ngram(spark):
    rng, vocabulary = random.Random(1), words(1, 300)
    texts = [" ".join(rng.choices(vocabulary, k=1_000)) for _ in range(10)]
    with stages_run(spark) as stages:
        tree = fit_suffix_tree(create_df(spark, enumerate(texts * 8)))
        score_texts(create_df(spark, enumerate(texts)), tree).collect()
    assert tree.states.count() > 5_000
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 5_000


def test_training_texts_are_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(text):
        read_count.add(1)
        return text

    docs_df = create_df(
        spark, enumerate(generate_phrases(seed, 12) for seed in range(20))
    )
    fit_suffix_tree(
        docs_df.withColumn("text", F.udf(count_reads).asNondeterministic()("text"))
    )
    assert read_count.value == 20


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    held_out_df = text_likelihoods(spark, small_data).filter("held_out")
    assert held_out_df.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    tree = fit_suffix_tree(create_df(spark, []))
    assert collect_sorted_tuples(score_texts(create_df(spark, [(1, "a b")]), tree)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
