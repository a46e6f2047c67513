"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from slotwise.operators import skew
from slotwise.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.support import TABLES, store, read_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The sample traffic spans a DST transition in this time zone, which must not affect results.
        "spark.sql.session.timeZone": "America/New_York",
        # Small Arrow batches force groups to span batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
    }
    session = build_session("slotwise tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_sample_dir("sf0.1")


def _write_tables_with_sample_model(
    folder: Path, rows_by_table: dict[str, list[dict]], sample_dir: str
) -> str:
    for name in TABLES:
        default_rows = read_rows(sample_dir, name) if name.startswith("model_") else []
        store(folder, name, rows_by_table.get(name, default_rows), sample_dir)
    return str(folder)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, tiny_tables) -> str:
    return _write_tables_with_sample_model(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(), tiny_tables
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, tiny_tables) -> str:
    return _write_tables_with_sample_model(
        tmp_path_factory.mktemp("empty"), {}, tiny_tables
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate large inputs: disable broadcast joins and lower the hot-key threshold to 100 rows."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 100)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
