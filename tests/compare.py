"""Helpers to compare Spark results with each other and with reference SQL, ignoring row order."""

from datetime import datetime

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from swellframe.queries import plain_sql
from swellframe.sources.inputs import SCHEMAS, input_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(input_path(data_dir, table)).create_view(table)
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query against a data directory."""
    with connect(data_dir) as connection:
        return connection.sql(plain_sql.statement(query_name)).to_arrow_table()


def flatten_landed_to_bronze(data_dir: str) -> dict[str, list[dict]]:
    """Flatten a directory's landed data into bronze rows using the reference SQL."""

    def iter_records(query_name):
        for row in run_reference_sql(query_name, data_dir).to_pylist():
            epochs = {
                name: int((row[name] - datetime(1970, 1, 1)).total_seconds())
                for name in (
                    "datetime_utc",
                    "midnight",
                    "dawn",
                    "sunrise",
                    "sunset",
                    "dusk",
                )
                if row.get(name)
            }
            record_id = row["fetch_id"] * 1_000 + row["record_pos"]
            yield {
                **row,
                **epochs,
                "epoch_s": epochs.get("datetime_utc"),
                "record_id": record_id,
            }

    weather = run_reference_sql("weather_csv_import", data_dir).to_pylist()
    tables = {
        "bronze_swells": list(iter_records("flatten_swell_components")),
        "bronze_sunlight": list(iter_records("flatten_sunlight")),
        "bronze_weather": [{**row, "record_id": row["line_id"]} for row in weather],
    }
    for row in iter_records("flatten_hourly_feeds"):
        tables.setdefault(f"bronze_{row['feed']}", []).append(row)
    return tables


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within a small floating-point tolerance."""
    actual, expected = _normalise_result(actual), _normalise_result(expected)
    assert list(zip(actual.schema.names, actual.schema.types, strict=True)) == list(
        zip(expected.schema.names, expected.schema.types, strict=True)
    )
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-10, atol=1e-10
    )


def _normalise_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalised_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(normalised_fields))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
