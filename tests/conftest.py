from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from doorstep.operators.skew import ROWS_PER_TASK_SETTING
from doorstep.session import build_session, configured
from doorstep.sources.tables import ALL_TABLES
from tests.awkward_shop import generate_edge_case_tables
from tests.support import append_data_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Set the hot-key threshold to 25 rows and disable auto-broadcast so small tables use large-table code paths."""
    with configured(
        spark,
        {ROWS_PER_TASK_SETTING: "25", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


def _get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def shop() -> str:
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return _get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward-shop")
    for table, rows in generate_edge_case_tables().items():
        append_data_file(data_dir, table, rows[::2])
        append_data_file(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-shop")
    for table in ALL_TABLES:
        append_data_file(data_dir, table, [])
    return str(data_dir)
