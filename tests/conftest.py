"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from walletscore.scale.skew import ROWS_PER_TASK_SETTING
from walletscore.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of representative tables with about 1,500 wallets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by disabling automatic broadcast joins and salting from 20 rows."""
    settings = {
        ROWS_PER_TASK_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
