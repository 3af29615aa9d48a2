"""Test the corpus queries and pipeline end to end on full data directories."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from swellframe.llm import plain_sql, queries, tables
from swellframe.llm.bpe import Tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import create_df, generate_text, same, collect_sorted_tuples

TABLES = ("documents", "benchmark", "labels", "pages")


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, small_data):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in TABLES:
        schema = pq.read_schema(f"{small_data}/{table}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_copies, plain_sql.EXACT_DEDUP_SQL, id="exact_copies"
        ),
        pytest.param(
            queries.benchmark_leaks, plain_sql.CONTAMINATION_SQL, id="benchmark_leaks"
        ),
        pytest.param(
            queries.near_copy_groups,
            plain_sql.NEAR_DUPLICATE_GROUPS_SQL,
            id="near_copy_groups",
        ),
    ],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, small_data), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.archived_pages,
        queries.secret_spans,
        queries.benchmark_leaks,
        queries.text_likelihoods,
        queries.token_round_trip,
        queries.document_languages,
        queries.document_quality,
        queries.page_texts,
        queries.near_copy_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_yield_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    item_text = generate_text(9, 20)
    pq.write_table(
        pa.table({"item_id": [0], "text": [item_text]}), tmp_path / "benchmark.parquet"
    )
    clean_rows = [
        (1, generate_text(1, 80) + " "),
        (2, generate_text(2, 50_000)),
        (None, generate_text(3, 30)),
        (3, "Short"),
    ]
    dropped_by_stage = {
        "language_id": [(10, None), (11, ""), (12, "1 2 3")],
        "exact_dedup": [(0, generate_text(1, 80)), clean_rows[3]],
        "near_dedup": [(13, generate_text(1, 78)), (14, "SHORT")],
        "decontamination": [
            (15, f"{generate_text(4, 300)} {item_text} {generate_text(5, 300)}")
        ],
    }
    rows = clean_rows + [
        row for stage_rows in dropped_by_stage.values() for row in stage_rows
    ]
    labelled_rows = [(*row, "xx" if row[0] == 1 else None) for row in rows]
    docs_df = input_df = create_df(
        spark, labelled_rows, "doc_id long, text string, lang string"
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = tables.stored(stage(spark, docs_df, str(tmp_path)), name)
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert docs_df.columns == input_df.columns
        same(collect_sorted_tuples(docs_df, "doc_id", "text"), rows)

    encode = Tokenizer.load().encode
    expected = [
        (doc_id, len(encode(text)), encode(text), True) for doc_id, text in clean_rows
    ]
    same(collect_sorted_tuples(tokenize(spark, docs_df, str(tmp_path))), expected)


def test_salted_join_matches_regular_join_on_skewed_key(spark):
    skewed_df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = tables.salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
