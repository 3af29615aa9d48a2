"""Incrementally updated results: windowed wind statistics, latest conditions and swell spells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.functions.times import HOUR
from swellframe.operators.frames import union_all
from swellframe.operators.ranking import first_per_key
from swellframe.operators.series import merge_spans
from swellframe.plans.hourly import GOOD_WIND_KPH
from swellframe.streaming.job import StreamJob, unseen

SPELL_GAP_SECONDS = 3 * HOUR


def _aggregate_windows(shares: DataFrame) -> DataFrame:
    return shares.groupBy("spot_id", "window_start", "window_end").agg(
        F.sum("readings").alias("readings"),
        F.sum("good_wind_readings").alias("good_wind_readings"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed_kph"),
        F.max("max_gust_kph").alias("max_gust_kph"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_count").alias("speed_count"),
    )


class WindWindows(StreamJob):
    """Compute mean wind speed and peak gust per spot over 6-hour windows sliding every 3 hours."""

    inputs = {"bronze_wind": ("record_id", "spot_id", "epoch_s", "speed", "gust")}
    time_columns = {"output": "window_start", "seen": "datetime_utc"}
    folds = {"output": _aggregate_windows}

    def prepare(self, wind_df: DataFrame) -> DataFrame:
        return wind_df.selectExpr(
            "record_id",
            "spot_id",
            "timestamp_seconds(epoch_s) AS datetime_utc",
            "speed",
            "gust",
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if not self.output.has_tag(tag):
            deduplicated_df = batch_df.dropDuplicates(["record_id"])
            new_records_df = unseen(
                self.tables["seen"], deduplicated_df, ["record_id"], tag
            )
            self.output.append(
                _aggregate_windows(_assign_sliding_windows(new_records_df)), tag
            )


def _assign_sliding_windows(readings_df: DataFrame) -> DataFrame:
    """Expand each reading into partial aggregates for the two sliding windows that contain it."""
    return readings_df.select(
        "*", F.window("datetime_utc", "6 hours", "3 hours")
    ).selectExpr(
        "spot_id",
        "window.start AS window_start",
        "window.end AS window_end",
        "1L AS readings",
        f"IF(speed <= {GOOD_WIND_KPH}, 1L, 0L) AS good_wind_readings",
        "gust AS max_gust_kph",
        "speed AS speed_sum",
        "IF(speed IS NULL, 0L, 1L) AS speed_count",
    )


class LatestConditions(StreamJob):
    """Upsert the latest weather record for each spot, ignoring older records that arrive late."""

    inputs = {
        "bronze_weather": (
            "spot_id",
            "record_id",
            "validdate",
            "t_2m_c",
            "wind_speed_10m_ms",
            "precip_1h_mm",
            "significant_wave_height_m",
        )
    }
    fixed_inputs = ("spots",)
    time_columns = {"output": None}

    def prepare(self, weather_df: DataFrame) -> DataFrame:
        return weather_df.select(*self.inputs["bronze_weather"])

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        spots_df = self.fixed["spots"].select("spot_id", "spot_name", "region_name")
        enriched_df = spots_df.join(_get_latest_records(batch_df), "spot_id", "right")
        self.output.upsert(
            enriched_df,
            lambda existing_df, updates_df: _get_latest_records(
                existing_df.unionByName(updates_df)
            ),
            tag,
        )


def _get_latest_records(df: DataFrame) -> DataFrame:
    return first_per_key(df, ["spot_id"], [F.desc("validdate"), "record_id"])


def _merge_spells(spells: DataFrame) -> DataFrame:
    aggregations = {"big_times": F.sum, "peak_height_m": F.max}
    return merge_spans(spells, ["spot_id"], SPELL_GAP_SECONDS - 1, aggregations)


class BigSwellSpells(StreamJob):
    """Sessionize big-swell readings into spells, using a three-hour inactivity gap.

    A late reading can extend a spell or merge two spells.
    """

    inputs = {"bronze_swells": ("spot_id", "epoch_s", "height_m")}
    time_columns = {"output": "end_utc", "seen": "end_utc"}
    folds = {"output": _merge_spells}

    def prepare(self, swells_df: DataFrame) -> DataFrame:
        big_swells_df = swells_df.filter(
            F.col("height_m") >= self.settings.thresholds.swell_height.big_wave
        )
        return big_swells_df.selectExpr(
            "spot_id",
            "timestamp_seconds(epoch_s) AS start_utc",
            "timestamp_seconds(epoch_s) AS end_utc",
            "height_m",
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        if self.output.has_tag(tag):
            return
        # Any reading can raise a spell's peak height, but only new timestamps increase its count.
        peaks_df = batch_df.groupBy("spot_id", "start_utc", "end_utc").agg(
            F.expr("0L AS big_times"), F.max("height_m").alias("peak_height_m")
        )
        timestamps_df = peaks_df.selectExpr(
            "spot_id", "start_utc", "end_utc", "1L AS big_times"
        )
        new_timestamps_df = unseen(
            self.tables["seen"], timestamps_df, ["spot_id", "end_utc"], tag
        )
        self.output.append(_merge_spells(union_all([peaks_df, new_timestamps_df])), tag)
