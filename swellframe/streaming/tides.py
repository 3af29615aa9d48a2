"""Streaming ingestion of overlapping tide responses into a deduplicated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.operators.frames import cached
from swellframe.operators.ranking import first_per_key
from swellframe.sources.feeds import TIDES
from swellframe.sources.payloads import clip_to_end_date, flatten, parse_responses
from swellframe.sources.table import Table
from swellframe.streaming.job import StreamJob


def _deduplicate_by_earliest_fetch(readings: DataFrame) -> DataFrame:
    return first_per_key(
        readings, ["spot_id", "datetime_utc"], ["fetch_id", "record_pos"]
    )


class TideIngest(StreamJob):
    """Deduplicate tides by spot and time, keeping the earliest fetch even if it arrives late."""

    inputs = {
        "feed_payloads": (
            "fetch_id",
            "spot_id",
            "feed",
            "start_date",
            "fetched_at",
            "status_code",
            "body",
            "error_text",
        )
    }
    time_columns = {"output": "datetime_utc", "set_aside": None}
    folds = {"output": _deduplicate_by_earliest_fetch}

    @property
    def set_aside(self) -> Table:
        """The quarantine table of failed tide responses, with their bodies and failure reasons."""
        return self.tables["set_aside"]

    def prepare(self, payloads_df: DataFrame) -> DataFrame:
        responses_df = parse_responses(payloads_df, [TIDES])
        return responses_df.withColumn(
            "body", F.expr("IF(status = 'failure', body, NULL)")
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            if not self.set_aside.has_tag(tag):
                self.set_aside.append(
                    batch_df.filter("status = 'failure'").drop("tides_records"), tag
                )
            readings_df = clip_to_end_date(
                flatten(batch_df, TIDES),
                self.settings.end_date,
                self.settings.time_zone,
            ).select(
                "spot_id",
                "datetime_utc",
                "tide_type",
                "height_m",
                "fetch_id",
                "record_pos",
            )
            if not self.output.has_tag(tag):
                self.output.append(_deduplicate_by_earliest_fetch(readings_df), tag)
