"""Write independent tables concurrently."""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from swellframe.session import use_bulk_conf
from swellframe.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Builders = Mapping[str, Callable[[], DataFrame]]
Failures = dict[str, BaseException]


class BuildError(RuntimeError):
    """One or more tables could not be written."""


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], object]]
) -> Failures:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle.

    Every job runs to completion. Failures are logged and returned, keyed by name.
    """
    with ThreadPoolExecutor(max_workers=len(tasks) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    for name, error in failures.items():
        logger.error("%s failed: %s", name, error)
    return failures


def store_tables(
    warehouse: Warehouse,
    builders: Builders,
    run_id: str | None = None,
    bulk: Collection[str] = (),
) -> Failures:
    """Overwrite each table with its builder's output, skipping tables already written by this run.

    ``bulk`` lists the tables to write in bulk mode; see ``Table.bulk``.
    """

    def write_table(name: str) -> None:
        table = warehouse.table(name, bulk=name in bulk)
        if table.has_tag(run_id):
            logger.info("%s is already finished", name)
        else:
            table.replace(builders[name](), run_id)
            logger.info("%s stored", name)

    with use_bulk_conf(warehouse.spark) if bulk else nullcontext():
        return run_concurrently(
            warehouse.spark, {name: partial(write_table, name) for name in builders}
        )


def raise_on_failures(failures: Failures) -> None:
    """Raise ``BuildError`` if any table failed. Use for stages that downstream stages depend on."""
    if failures:
        first_error = next(iter(failures.values()))
        raise BuildError(f"could not store {', '.join(failures)}") from first_error
