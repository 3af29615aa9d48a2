"""Shared test fixtures, including the Spark session and data directories."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from swellframe.session import build_session
from swellframe.sources.files import Folder
from swellframe.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.tables import write_input_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "swellframe-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            # A UTC offset of +05:45 exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def break_once(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Fail a table's nth upcoming write after its data files are written but before the commit."""

    def inject_failure(table: str, nth: int = 1) -> None:
        original_create_text = Folder.create_text
        attempts = count(1)

        def flaky_create_text(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(f"/{table}/versions") and next(attempts) == nth:
                raise OSError("power cut")
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", flaky_create_text)

    return inject_failure
