"""Fetch planned windows from the provider and land the responses."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellframe.operators.ranking import number_in_blocks
from swellframe.sources.inputs import input_path
from swellframe.sources.provider import Provider


def fetch_windows(windows: DataFrame, provider: Provider, data_dir: str) -> None:
    """Fetch each window once and append the responses to ``feed_payloads`` in the data directory.

    HTTP errors and connection failures are landed like any other result, for the bronze job to
    log. Fetch ids increment from the run's start time in epoch microseconds. Every request takes
    longer than a microsecond, so a later run's ids are always higher.
    """
    base_id = time.time_ns() // 1_000
    numbered_windows = number_in_blocks(
        windows,
        "fetch_id",
        block=F.col("start_date"),
        order=["start_date", "spot_id", "feed"],
    )
    requests = numbered_windows.withColumn("fetch_id", F.col("fetch_id") + base_id)
    provider.fetch(requests).write.parquet(
        input_path(data_dir, "feed_payloads"), mode="append"
    )
