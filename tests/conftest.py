from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables
from tillhouse import Warehouse, build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/London",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write empty tables and a header-only landing file, since having no files is an error."""
    header = (
        b"Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    )
    header_row = {"file_name": "quiet.csv", "line_no": 1, "content": header}
    return write_tables(tmp_path_factory.mktemp("empty"), landing_lines=[header_row])


@pytest.fixture
def folder_of(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory, leaving the rest empty."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"tables{next(counter)}", **tables)


@pytest.fixture
def warehouse_of(spark, folder_of) -> Callable[..., Warehouse]:
    return lambda **tables: Warehouse(spark, folder_of(**tables))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
