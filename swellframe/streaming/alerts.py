"""Append-only alerts for hazards and hours with ideal conditions, each emitted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.functions.times import (
    DAY,
    HOUR,
    to_local_date,
    hour_of_day,
    time_bucket,
)
from swellframe.operators.frames import union_all
from swellframe.plans import conditions
from swellframe.streaming.job import StreamJob


class HazardAlerts(StreamJob):
    """Emit an alert when a record's wind, rain or wave height exceeds its highest threshold."""

    inputs = {
        "bronze_weather": (
            "record_id",
            "spot_id",
            "validdate",
            "wind_speed_10m_ms",
            "precip_1h_mm",
            "significant_wave_height_m",
        )
    }

    def prepare(self, weather_df: DataFrame) -> DataFrame:
        thresholds = self.settings.thresholds
        hazard_rules = {
            conditions.GALE: ("wind_speed_10m_ms", thresholds.wind.strong),
            conditions.DOWNPOUR: ("precip_1h_mm", thresholds.rain.moderate),
            conditions.HEAVY_SEA: (
                "significant_wave_height_m",
                thresholds.sea_height.rough,
            ),
        }
        checks_sql = ", ".join(
            f"struct('{hazard}' AS hazard, {measure} AS measure_value, {measure} > {threshold} AS raised)"
            for hazard, (measure, threshold) in hazard_rules.items()
        )
        return (
            weather_df.selectExpr(
                "*", "validdate AS datetime_utc", f"inline(array({checks_sql}))"
            )
            .filter("raised")
            .select("record_id", "hazard", "spot_id", "datetime_utc", "measure_value")
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.output.append_missing(batch_df.distinct(), ["record_id", "hazard"], tag)


def _aggregate_hour_masks(signals: DataFrame) -> DataFrame:
    masks = (F.bit_or(mask_name).alias(mask_name) for mask_name in ("waves", "weather"))
    return signals.groupBy("spot_id", "day_start").agg(*masks)


class IdealAlerts(StreamJob):
    """Emit one alert per spot and hour as soon as both streams report ideal conditions.

    State consists of two bitmasks per spot and UTC day, one for waves and one for weather, with a
    bit set for each qualifying hour.
    """

    inputs = {
        "bronze_surf": ("spot_id", "epoch_s", "surf_min", "surf_max"),
        "bronze_weather": ("spot_id", "validdate", "wind_speed_10m_ms", "precip_1h_mm"),
    }
    time_columns = {"output": "datetime_utc", "signals": "day_start"}
    folds = {"signals": _aggregate_hour_masks}

    def prepare(self, surf_df: DataFrame, weather_df: DataFrame) -> DataFrame:
        thresholds = self.settings.thresholds.conditions
        ideal_waves_df = (
            surf_df.withColumn("wave_height_avg_m", F.expr("(surf_min + surf_max) / 2"))
            .filter(conditions.ideal_waves_predicate(thresholds))
            .select(
                "spot_id",
                *_build_day_mask_columns(F.timestamp_seconds("epoch_s"), "waves"),
            )
        )
        ideal_weather_df = (
            weather_df.withColumnRenamed("precip_1h_mm", "precipitation_1h_mm")
            .filter(conditions.ideal_weather_predicate(thresholds))
            .select("spot_id", *_build_day_mask_columns(F.col("validdate"), "weather"))
        )
        return union_all([ideal_waves_df, ideal_weather_df])

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        signals_table = self.tables["signals"]
        # Write alerts first: once signals are committed, a retry treats them as already alerted.
        if not self.output.has_tag(tag):
            state_df = signals_table.read(
                signals_table.periods_of(batch_df), like=batch_df
            )
            local_date = to_local_date("datetime_utc", self.settings.time_zone)
            alerts_df = _find_new_ideal_hours(state_df, batch_df).withColumn(
                "date_local", local_date
            )
            self.output.append(alerts_df, tag)
        if not signals_table.has_tag(tag):
            signals_table.append(_aggregate_hour_masks(batch_df), tag)


def _build_day_mask_columns(event_time: Column, mask_name: str) -> list[Column]:
    return [
        F.timestamp_seconds(time_bucket(event_time, DAY) * DAY).alias("day_start"),
        F.pow(2, hour_of_day(event_time)).cast("int").alias(mask_name),
    ]


def _find_new_ideal_hours(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the hours that qualify on both waves and weather for the first time in this batch."""
    alerted_mask_sql = (
        "bit_or(IF(is_old, waves, NULL)) & bit_or(IF(is_old, weather, NULL))"
    )
    new_mask_sql = (
        f"bit_or(waves) & bit_or(weather) & ~coalesce({alerted_mask_sql}, 0) AS fresh"
    )
    return (
        union_all([state_df.withColumn("is_old", F.lit(True)), batch_df])
        .groupBy("spot_id", "day_start")
        .agg(F.expr(new_mask_sql))
        .filter("fresh <> 0")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .filter("getbit(fresh, hour) = 1")
        .selectExpr(
            "spot_id",
            f"timestamp_seconds(unix_seconds(day_start) + hour * {HOUR}) AS datetime_utc",
        )
    )
