"""Test the language and quality models on held-out documents and edge cases."""

import pytest
from pyspark.sql import functions as F

from swellframe.llm.language_id import (
    fit_language_tagger,
    identify_language,
    filter_by_language_score,
)
from swellframe.llm.quality import fit_quality_model, score_quality
from swellframe.llm.queries import document_languages, document_quality, read_table
from swellframe.llm.tables import balanced_sample
from tests.llm.corpus import create_df, same, collect_sorted_tuples


@pytest.fixture(scope="module")
def documents(spark, small_data):
    return read_table(spark, small_data, "documents")


@pytest.fixture(scope="module")
def labels(spark, small_data):
    return read_table(spark, small_data, "labels")


@pytest.fixture(scope="module")
def tagger(documents):
    return fit_language_tagger(documents.filter("doc_id >= 300"))


@pytest.fixture(scope="module")
def unseen_words(documents, labels):
    """Return 40 words from a held-out, high-quality document in each language."""
    high_quality_df = documents.join(labels.filter("quality = 1"), "doc_id")
    rows = (
        high_quality_df.filter("doc_id < 300 AND n_chars > 1000")
        .orderBy("doc_id")
        .collect()
    )
    return {row.lang: row.text.split()[30:70] for row in rows}


def compute_match_rate(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_language_accuracy_on_held_out_documents(spark, small_data, documents):
    predictions_df = (
        document_languages(spark, small_data)
        .join(documents, "doc_id")
        .filter("held_out")
    )
    assert (
        compute_match_rate(predictions_df, "lang_pred = lang AND score BETWEEN 0 AND 1")
        >= 0.98
    )


def test_detects_language_switches_at_word_level(spark, tagger, unseen_words):
    mixed_text = " ".join(
        unseen_words["de"][:15] + unseen_words["fr"] + unseen_words["es"][:15]
    )
    (row,) = identify_language(create_df(spark, [(1, mixed_text)]), tagger).collect()
    assert [span.lang for span in row.spans] == ["de", "fr", "es"]
    assert [span.first_word for span in row.spans] == pytest.approx([0, 15, 55], abs=2)
    assert sum(span.n_words for span in row.spans) == 70
    assert (row.lang_pred, row.score) == ("fr", pytest.approx(40 / 70, abs=0.05))


def test_language_id_handles_edge_case_rows(spark, tagger, unseen_words):
    long_text = " ".join(unseen_words["en"] * 1_000 + unseen_words["de"] * 9_000)
    mixed_text = " ".join(
        word for lang_words in unseen_words.values() for word in lang_words
    )
    french_row = (None, " ".join(unseen_words["fr"]))
    docs_df = create_df(
        spark,
        [(1, None), (2, ""), (3, "12 ... 3"), (4, long_text), french_row, french_row],
    )
    tagged_df = identify_language(docs_df, tagger).withColumn(
        "score", F.round("score", 1)
    )
    same(
        collect_sorted_tuples(tagged_df, "doc_id", "lang_pred", "score"),
        [(n, "und", 0.0) for n in (1, 2, 3)]
        + [(4, "de", 0.9)]
        + [(None, "fr", 1.0)] * 2,
    )
    filtered_df = filter_by_language_score(
        docs_df.union(create_df(spark, [(5, mixed_text)])), tagger
    )
    assert filtered_df.columns == docs_df.columns
    same(
        collect_sorted_tuples(filtered_df, "doc_id", "score"),
        [(4, "extra"), (None, "extra"), (None, "extra")],
    )


def test_tagger_without_labels_predicts_und_and_keeps_texts_with_words(spark):
    rows = [(1, "words", None), (2, "42", "en")]
    docs_df = create_df(spark, rows, "doc_id long, text string, lang string")
    tagger = fit_language_tagger(docs_df)
    assert (
        collect_sorted_tuples(identify_language(docs_df, tagger), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs_df, tagger), "doc_id"
    ) == [(1,)]


def test_quality_accuracy_on_held_out_documents(spark, large_data):
    labels_df = read_table(spark, large_data, "labels")
    predictions_df = (
        document_quality(spark, large_data).filter("held_out").join(labels_df, "doc_id")
    )
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert (
        min(row[1] for row in predictions_df.groupBy("quality").agg(accuracy).collect())
        >= 0.95
    )


def test_quality_score_is_length_weighted_mean_of_line_scores(
    spark, documents, labels, unseen_words
):
    good_line = " ".join(unseen_words["en"]).rstrip(",.") + "."
    # Synthetic low-quality text.
    bad_line = " ".join(f"{word}###" for word in unseen_words["en"])
    rows = [
        (1, "\n\n".join([good_line] * 4 + [bad_line] * 4)),
        (2, "\n".join([good_line] * 20_000)),
    ]
    rows += [(3, None), (4, ""), (5, " \n "), (None, bad_line), (None, bad_line)]
    model = fit_quality_model(documents, labels.filter("doc_id >= 300"))
    mixed_row, long_row, *edge_case_rows = score_quality(
        create_df(spark, rows), model
    ).collect()

    assert [round(score) for score in mixed_row.line_scores] == [1] * 4 + [0] * 4
    weighted_sum = len(good_line) * sum(mixed_row.line_scores[:4]) + len(
        bad_line
    ) * sum(mixed_row.line_scores[4:])
    assert mixed_row.score == pytest.approx(
        weighted_sum / (4 * len(good_line + bad_line))
    )
    assert long_row.score > 0.9 and len(long_row.line_scores) == 20_000
    assert [(row.score, row.line_scores) for row in edge_case_rows[:3]] == [
        (0.0, [])
    ] * 3
    assert edge_case_rows[3].score == edge_case_rows[4].score < 0.3


def test_quality_score_is_neutral_without_usable_labels(spark):
    docs_df = create_df(spark, [(1, "Some text."), (2, None)])
    labels_df = create_df(
        spark, [(1, None), (None, 1), (2, 1), (1, 7)], "doc_id long, quality int"
    )
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels_df))
    same(collect_sorted_tuples(scored_df, "doc_id", "score"), [(1, 0.5), (2, 0.0)])


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id < 500, 'rare', 'usual') AS kind")
    sample = collect_sorted_tuples(
        balanced_sample(df, "kind", ["id"], 200), "kind", "id"
    )
    assert len(sample) == 200 and 70 < sum(kind == "rare" for kind, _ in sample) < 130
    assert sample == collect_sorted_tuples(
        balanced_sample(df.repartition(3), "kind", ["id"], 200), "kind", "id"
    )
