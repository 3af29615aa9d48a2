"""Tests for rounding, date and time functions, rule tables and shared aggregates."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from random import Random
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellframe.config import LOCAL_ZONE
from swellframe.functions import aggregates, cases, labels, rounding, scores, times
from tests.tables import (
    to_epoch_seconds,
    create_df,
    from_epoch_seconds,
    collect_sorted_tuples,
    parse_utc,
    values,
)


def evaluate_column(spark, column, inputs, schema_ddl="x double"):
    """Evaluate a column expression for each input, preserving input order."""
    rows = [
        (n, *(value if isinstance(value, tuple) else [value]))
        for n, value in enumerate(inputs)
    ]
    return values(
        create_df(spark, f"n int, {schema_ddl}", rows).withColumn("out", column),
        "out",
        "n",
    )


@pytest.mark.parametrize("places", [0, 1, 2, 6])
@pytest.mark.parametrize(
    ("function", "mode"),
    [(rounding.half_up, ROUND_HALF_UP), (rounding.half_even, ROUND_HALF_EVEN)],
)
def test_rounding_matches_decimal_arithmetic(spark, function, mode, places):
    rng = Random(places)
    numbers = [
        Decimal(rng.randrange(-(10**9), 10**9) * 5).scaleb(-rng.randint(1, 8))
        for _ in range(5_000)
    ]
    pre_rounded = [
        number.quantize(Decimal("1e-6"), ROUND_HALF_UP) for number in numbers
    ]
    expected = [
        float(number.quantize(Decimal(10) ** -places, mode)) for number in pre_rounded
    ]
    assert (
        evaluate_column(spark, function("x", places), map(float, numbers)) == expected
    )


def test_rounding_ignores_floating_point_error(spark):
    inputs = [71.54999999999998, 71.55, 71.55000000000001, None]
    assert evaluate_column(spark, rounding.half_up("x", 1), inputs) == [
        71.6,
        71.6,
        71.6,
        None,
    ]
    assert repr(evaluate_column(spark, rounding.half_up("x", 1), [-0.04])) == "[0.0]"


@pytest.mark.parametrize("zone", ["UTC", LOCAL_ZONE, "Australia/Lord_Howe"])
def test_date_parts_use_given_time_zone(spark, zone):
    rng = Random(1)
    dst_transition = to_epoch_seconds("2018-11-04 03:00")
    timestamps = [
        from_epoch_seconds(rng.randrange(-(10**8), 2 * 10**9)) for _ in range(500)
    ]
    timestamps += [
        from_epoch_seconds(dst_transition - 1),
        from_epoch_seconds(dst_transition),
        from_epoch_seconds(-0.5),
    ]
    date_parts = F.struct(
        times.to_local_timestamp("x", zone),
        times.to_local_date("x", zone),
        times.hour_of_day("x", zone),
        times.day_of_week(times.to_local_date("x", zone)),
    )
    local_timestamps = [
        ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for ts in timestamps
    ]
    assert [
        tuple(row.values())
        for row in evaluate_column(spark, date_parts, timestamps, "x timestamp")
    ] == [(ts, ts.date(), ts.hour, ts.isoweekday() % 7) for ts in local_timestamps]


def test_truncate_to_hour_rounds_down(spark):
    timestamps = [
        parse_utc("1969-12-31 23:59:59.5"),
        parse_utc("2021-03-04 05:00"),
        parse_utc("2021-03-04 05:59:59"),
    ]
    assert evaluate_column(
        spark, times.truncate_to_hour("x"), timestamps, "x timestamp"
    ) == [
        parse_utc("1969-12-31 23:00"),
        parse_utc("2021-03-04 05:00"),
        parse_utc("2021-03-04 05:00"),
    ]


def test_end_of_day_includes_repeated_hour_when_dst_ends():
    assert times.end_of_day_epoch(date(2022, 12, 31), LOCAL_ZONE) == to_epoch_seconds(
        "2023-01-01 02:59:59"
    )
    assert times.end_of_day_epoch(date(2019, 2, 16), LOCAL_ZONE) == to_epoch_seconds(
        "2019-02-17 02:59:59"
    )


def test_to_local_timestamp_preserves_fractional_seconds(spark):
    local_timestamp = times.to_local_timestamp("x", LOCAL_ZONE)
    assert evaluate_column(
        spark, local_timestamp, [parse_utc("2021-01-01 01:00:00.25")], "x timestamp"
    ) == [datetime(2020, 12, 31, 22, 0, 0, 250_000)]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (labels.wave_size, {0.6: "Meio Metrinho", 0.61: "Meio Metro", 4.99: "2 Conto"}),
        (labels.wave_size, {5: "Gigante", None: "Gigante"}),
        (labels.swell_size, {0.49: "Muito Pequeno", 0.5: "Pequeno", 2: "Muito Grande"}),
        (labels.swell_sector, {45: "Norte", 46: "Leste", 135.5: "Norte", 315: "Oeste"}),
        (labels.wind_sector, {45: "Norte", 135.5: "Oeste", 315: "Norte", 361: "Oeste"}),
        (
            labels.tide_level,
            {-0.51: "Maré Muito Baixa", -0.5: "Maré Baixa", 2: "Maré Muito Alta"},
        ),
        (
            labels.tide_suitability,
            {0.2: "Favorável", 1.2: "Favorável", None: "Desfavorável"},
        ),
        (
            labels.wind_strength,
            {10: "Vento Fraco", 35: "Vento Forte", None: "Vento Muito Forte"},
        ),
        (labels.rainfall, {0: "Sem Chuva", -1: "Chuva Fraca", 2: "Chuva Moderada"}),
        (labels.surf_light, {11: "Limitado para Surf", 11.01: "Bom para Surf"}),
        (
            labels.season,
            {12: "Verão", 2: "Verão", 3: "Outono", 8: "Inverno", 9: "Primavera"},
        ),
    ],
)
def test_labels_at_boundary_values(spark, rule, expected):
    assert evaluate_column(spark, rule("x"), expected) == list(expected.values())


def test_map_labels_handles_quotes_and_backslashes(spark):
    rule = cases.map_labels("x", {"d'água": "a\\b"})
    assert evaluate_column(spark, rule, ["d'água", "other"], "x string") == [
        "a\\b",
        None,
    ]


def test_quality_index_scores_nulls_as_zero_and_caps_at_100(spark):
    rows = [
        (3, 1.0, 8.0, 0.2),
        (5, 2.0, 15.0, 1.0),
        (None, 1.0, None, 1.3),
        (None,) * 4,
    ]
    schema_ddl = "rating int, height double, period double, tide double"
    quality_index = scores.surf_quality_index("rating", "height", "period", "tide")
    assert evaluate_column(
        spark, quality_index, [(2, 1.0, 8.0, 0.2), *rows], schema_ddl
    ) == [81, 100, 100, 15, 0]


def test_correlation_is_null_for_a_constant_and_skips_incomplete_pairs(spark):
    varying_rows = [(1, 1.0, 2.0), (1, 2.0, 1.0), (1, 4.0, 8.0), (1, None, 100.0)]
    constant_rows = [(2, 0.1, 1.0), (2, 0.1, 2.0), (2, 0.1, 3.0), (3, 1.0, 1.0)]
    df = create_df(spark, "key int, x double, y double", varying_rows + constant_rows)
    assert collect_sorted_tuples(
        df.groupBy("key").agg(aggregates.correlation("x", "y"))
    ) == [
        (1, pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 8])[0, 1])),
        (2, None),
        (3, None),
    ]


def test_months_are_deduplicated_and_sorted_numerically(spark):
    df = create_df(spark, "month bigint", [(11,), (2,), (12,), (1,), (2,)])
    assert collect_sorted_tuples(
        df.agg(aggregates.format_distinct_months("month"))
    ) == [("1, 2, 11, 12",)]
