"""Parse, validate and flatten raw JSON responses into typed rows.

These transformations trigger no shuffles or actions, so they also work on streams. A valid body is
parsed once with its feed's schema, and a malformed body never raises an exception.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.functions.cases import case_when
from swellframe.functions.times import epoch_to_timestamp, end_of_day_epoch
from swellframe.sources.feeds import FEEDS, Feed

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_responses(
    payloads_df: DataFrame, feeds: Sequence[Feed] = FEEDS, keep_records: bool = True
) -> DataFrame:
    """Parse and validate responses for the given feeds, filtering out all other feeds.

    Adds ``is_json``, ``failure_kind``, ``status`` and ``row_count``, plus one ``<feed>_records``
    array column per feed, populated for that feed's valid responses. If ``keep_records`` is false,
    records are only counted, which is faster.
    """
    schemas = {
        feed.name: feed.record if keep_records else _minimal_record_schema(feed)
        for feed in feeds
    }
    with_sentinel_df = payloads_df.withColumn("_hash", F.xxhash64("body")).withColumn(
        "_mark", F.expr("""concat('{"mark":', _hash, '}')""")
    )
    envelopes_df = with_sentinel_df.filter(F.col("feed").isin(*schemas)).withColumns(
        {
            f"_{name}": F.when(
                F.col("feed") == name,
                _parse_body(
                    f"struct<mark: long, data: struct<{name}: array<struct<{schema}>>>>"
                ),
            )
            for name, schema in schemas.items()
        }
    )
    schema_checks = ", ".join(_envelope_is_valid(f"_{name}") for name in schemas)
    checked_df = envelopes_df.withColumn(
        "_fits", F.expr(f"coalesce({schema_checks}, false)")
    ).withColumn("_untyped", F.when(~F.col("_fits"), _parse_body("string")))
    parsed_df = checked_df.withColumn(
        "is_json",
        F.expr(
            f"_fits OR coalesce({_envelope_is_valid('_untyped', ' = _mark')}, false)"
        ),
    ).withColumns(
        {
            f"{name}_records": _extract_records(name, schema)
            for name, schema in schemas.items()
        }
    )

    failure_cases = {
        "status_code IS NULL": "transport",
        "status_code <> 200": "http",
        "NOT is_json": "bad_json",
        "row_count = 0": "no_records",
    }
    count_exprs = ", ".join(_row_count_expr(feed) for feed in feeds)
    return parsed_df.withColumn(
        "row_count", F.expr(f"coalesce({count_exprs}, 0L)")
    ).select(
        *payloads_df.columns,
        "is_json",
        case_when(failure_cases).alias("failure_kind"),
        case_when({"row_count > 0": "success"}, "failure").alias("status"),
        "row_count",
        *(f"{name}_records" for name in schemas if keep_records),
    )


def flatten(responses_df: DataFrame, *feeds: Feed) -> DataFrame:
    """Explode parsed responses into one row per record (per component for swells).

    Rows without a timestamp are dropped. ``record_pos`` and ``slot`` are zero-based positions in
    the response, assigned before filtering. Multiple feeds without components can be flattened in
    one pass; each row then has nulls in the other feeds' columns.
    """
    if len(feeds) > 1 and any(feed.components for feed in feeds):
        raise ValueError("a feed with components must be flattened on its own")
    arrays = [
        F.coalesce(f"{feed.name}_records", F.array()).alias(feed.name) for feed in feeds
    ]
    metadata_columns = ["fetch_id", "spot_id", "feed", "start_date", "fetched_at"]
    exploded_df = responses_df.select(*metadata_columns, *arrays).select(
        *metadata_columns,
        F.posexplode(F.arrays_zip(*(feed.name for feed in feeds))).alias(
            "record_pos", "element"
        ),
    )

    position_columns = ["record_pos"]
    field_paths: dict[str, list[str]] = {}
    for feed in feeds:
        record_path = f"element.{feed.name}"
        if feed.components:
            components = F.posexplode(f"{record_path}.{feed.components}")
            exploded_df = exploded_df.select("*", components.alias("slot", "component"))
            position_columns.append("slot")
        for column, path in feed.columns.items():
            field_paths.setdefault(column, []).append(
                path.replace("record", record_path, 1)
            )

    time_column = feeds[0].time_column
    column_exprs = [
        f"coalesce({', '.join(paths)}) AS {column}"
        for column, paths in field_paths.items()
    ]
    return (
        exploded_df.selectExpr(*metadata_columns, *position_columns, *column_exprs)
        .withColumn("datetime_utc", epoch_to_timestamp(time_column))
        .filter("datetime_utc IS NOT NULL")
    )


def read_records(payloads_df: DataFrame, *feeds: Feed) -> DataFrame:
    """Parse and flatten raw responses in one step."""
    return flatten(parse_responses(payloads_df, feeds), *feeds)


def clip_to_end_date(records_df: DataFrame, end_date: date, zone: str) -> DataFrame:
    """Drop forecasts later than 23:59:59 local time on the end date."""
    cutoff = F.timestamp_seconds(F.lit(end_of_day_epoch(end_date, zone)))
    return records_df.filter(F.col("datetime_utc") <= cutoff)


def _parse_body(document_type: str) -> Column:
    """Parse the body inside a JSON envelope so trailing content can be detected.

    Spark's parser stops after the first value and ignores the rest. In the envelope, the body must
    parse as exactly one element between two sentinels. The sentinels contain the body's hash, so a
    body that closes the envelope early cannot forge them.
    """
    envelope = F.expr(
        """concat('{"documents":[', _mark, ',', body, ',', _mark, ']}')"""
    )
    return F.from_json(
        envelope,
        f"documents array<{document_type}>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def _envelope_is_valid(envelope: str, sentinel_predicate: str = ".mark = _hash") -> str:
    checks = " AND ".join(
        f"get({envelope}.documents, {i}){sentinel_predicate}" for i in (0, 2)
    )
    return f"{envelope}.misfit IS NULL AND array_size({envelope}.documents) = 3 AND {checks}"


def _extract_records(name: str, schema: str) -> Column:
    # Valid JSON with a type mismatch is reparsed as a variant. This is slower, but nulls only the
    # mismatched value instead of the whole array. The variant parser rejects duplicate keys, so
    # those bodies fall back to per-record parsing.
    raw_records_expr = (
        f"from_json(body, 'data struct<{name}: array<string>>').data.{name}"
    )
    return F.expr(
        f"""CASE WHEN status_code = 200 AND _fits THEN _{name}.documents[1].data.{name}
                 WHEN status_code = 200 AND is_json THEN coalesce(
                     try_variant_get(
                         try_parse_json(body), '$.data.{name}', 'array<struct<{schema}>>'),
                     transform({raw_records_expr}, each -> from_json(each, 'struct<{schema}>')))
            END"""
    )


def _minimal_record_schema(feed: Feed) -> str:
    return f"{feed.components}: array<struct< >>" if feed.components else " "


def _row_count_expr(feed: Feed) -> str:
    records_column = f"{feed.name}_records"
    if not feed.components:
        return f"bigint(array_size({records_column}))"
    size_expr = f"coalesce(array_size(record.{feed.components}), 0)"
    return f"aggregate({records_column}, 0L, (total, record) -> total + {size_expr})"
