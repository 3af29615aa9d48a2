"""Test helper for capturing metrics of the Spark stages run by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the StageData of the block's executed stages."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt, {n for job in jobs for n in job.stageIds}
    )
    stages += [attempt for attempt in attempts if attempt.numCompleteTasks()]
