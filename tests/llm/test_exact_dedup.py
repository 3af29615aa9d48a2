"""Test streaming deduplication across micro-batches, restarts and hash collisions."""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from swellframe.llm.exact_dedup import DedupStream, drop_exact_duplicates
from tests.llm.corpus import create_df, generate_text, same, collect_sorted_tuples

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def write_batch(source_dir, filename, rows):
    source_dir.mkdir(exist_ok=True)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), source_dir / filename)
    return str(source_dir / filename)


def test_deduplicates_edge_case_rows_in_single_file(spark, tmp_path):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, "a b"),
        (2, "a\t\x0b\x0c\r\nb"),
        (3, "ab"),
        (4, "a b"),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "x"),
        (8, "x"),
        (9, long_text),
        (10, long_text + "!"),
    ]
    source_path = write_batch(tmp_path / "new files", "docs.parquet", rows)
    report_df = DedupStream(spark, source_path, str(tmp_path / "store")).catch_up()
    same(
        collect_sorted_tuples(report_df, *DEDUP_RESULT_COLUMNS),
        [(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True)]
        + [(5, 5, 2, True), (6, 5, 2, False), (7, 7, 2, True), (7, 7, 2, False)]
        + [(None, 8, 2, False), (8, 8, 2, True), (9, 9, 1, True), (10, 10, 1, True)],
    )
    assert (
        report_df.filter("doc_id = 2").first().digest
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_state_persists_across_batches_and_crash_recovery(spark, tmp_path, monkeypatch):
    original_write_parquet = DataFrameWriter.parquet

    def fail_before_commit(writer, path, **options):
        original_write_parquet(writer, path, **options)
        if "/ledger/" in path:
            Path(path, "_SUCCESS").unlink()
            raise OSError("power cut")

    source_dir = tmp_path / "docs"
    store_dir = tmp_path / "store"
    stream = DedupStream(spark, str(source_dir), str(store_dir), files_per_batch=1)
    write_batch(source_dir, "1.parquet", [(5, "ab"), (6, "cd")])
    stream.catch_up()

    write_batch(source_dir, "2.parquet", [(1, "ab"), (2, "new"), (9, "a b")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataFrameWriter, "parquet", fail_before_commit)
        stream.catch_up()
    same(
        collect_sorted_tuples(stream.catch_up(), *DEDUP_RESULT_COLUMNS, "first_id"),
        [(5, 9, 3, False, 5), (1, 9, 3, False, 5), (9, 9, 3, True, 5)]
        + [(6, 6, 1, True, 6), (2, 2, 1, True, 2)],
    )
    success_markers = sorted(store_dir.glob("ledger/batch-*/*/_SUCCESS"))
    assert [pq.read_table(marker.parent).num_rows for marker in success_markers] == [
        2,
        3,
    ]
    assert len(list(store_dir.glob("ledger/batch-1/*"))) == 2
    checkpoint_conf = json.loads(
        (store_dir / "state/offsets/1").read_text().splitlines()[1]
    )["conf"]
    assert "RocksDB" in checkpoint_conf["spark.sql.streaming.stateStore.providerClass"]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    write_batch(tmp_path / "docs", "1.parquet", [(1, "aa"), (2, "bb")])
    write_batch(tmp_path / "docs", "2.parquet", [(3, "b b"), (4, "cc"), (5, "aa")])
    stream = DedupStream(
        spark,
        str(tmp_path / "docs"),
        str(tmp_path / "store"),
        files_per_batch=1,
        digest=F.length,
    )
    same(
        collect_sorted_tuples(stream.catch_up(), *DEDUP_RESULT_COLUMNS),
        [
            (1, 1, 2, True),
            (5, 1, 2, False),
            (2, 3, 2, False),
            (3, 3, 2, True),
            (4, 4, 1, True),
        ],
    )


def test_dedup_keeps_one_full_row_per_text_with_skewed_input(spark):
    docs_df = create_df(
        spark, [(n, "hot") for n in range(3, 3_000)] + [(1, "cold"), (1, "cold")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    same(
        collect_sorted_tuples(deduped_df, "doc_id", "text", "place"),
        [(3, "hot", "extra"), (1, "cold", "extra")],
    )
