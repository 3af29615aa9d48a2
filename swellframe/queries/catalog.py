"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swellframe.queries import (
    builds,
    gold,
    ingestion,
    marts,
    models,
    profiling,
    reports,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingestion,
        silver,
        gold,
        marts,
        reports,
        profiling,
        builds,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
