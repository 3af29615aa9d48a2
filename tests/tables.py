"""Helpers for building small test tables and collecting results as Python values."""

import gzip
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swellframe.sources.inputs import ALL_SERIES, SCHEMAS, input_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

WINDOW_START = date(2021, 8, 31)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_seconds(text: str) -> int:
    return int(parse_utc(text).timestamp())


def from_epoch_seconds(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def create_arrow_table(schema_ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build a table from ``name type, ...`` DDL and tuples or mappings (missing keys are null)."""
    fields = [column.split() for column in schema_ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema_ddl, rows))


def create_input_df(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame for an input table. Rows default to spot 1 and sequential IDs."""
    rows_with_defaults = [
        {"spot_id": 1, "record_id": row_number, "line_id": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return create_df(spark, SCHEMAS[table], rows_with_defaults)


def create_bronze_tables(
    spark: SparkSession, **rows: Sequence[Mapping]
) -> dict[str, DataFrame]:
    """Create DataFrames for all seven bronze series. Omitted series are empty."""
    return {
        name: create_input_df(spark, f"bronze_{name}", *rows.get(name, []))
        for name in ALL_SERIES
    }


def make_payload(
    fetch_id: int, feed: str, records: object, **overrides: object
) -> dict:
    """Build a payload row for a successful response containing the given records."""
    return {
        "fetch_id": fetch_id,
        "spot_id": 1,
        "feed": feed,
        "start_date": WINDOW_START,
        "fetched_at": parse_utc("2023-01-05"),
        "status_code": 200,
        "content_type": "application/json",
        "body": json.dumps({"data": {feed: records}}, ensure_ascii=False),
        **overrides,
    }


def land_response(root: Path, spot_id: int, feed: str, records: object) -> Path:
    """Write a successful response and manifest with a fixed timestamp; return their directory."""
    response_dir = root / f"spot_id={spot_id}" / feed / f"start={WINDOW_START}"
    response_dir.mkdir(parents=True)
    manifest = {
        "entity": feed,
        "start_date": WINDOW_START,
        "saved_at_utc": "2023-01-05T00:00:00Z",
    }
    manifest = json.dumps({**manifest, "status_code": 200}, default=str)
    (response_dir / "response.meta.json").write_text(manifest)
    body = make_payload(0, feed, records)["body"]
    (response_dir / "response.json.gz").write_bytes(gzip.compress(body.encode()))
    return response_dir


def write_input_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables to a data directory as Parquet. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema_ddl, tables.get(name, [])),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table from a data directory as a list of dicts."""
    return pq.read_table(input_path(data_dir, table)).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (all by default) as ascending tuples, nulls first, with UTC timestamps."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect one column as a list, sorted by ``order_by`` or else by the column itself."""
    return [
        row[-1]
        for row in collect_sorted_tuples(
            df, *dict.fromkeys([order_by or column, column])
        )
    ]
