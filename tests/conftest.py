"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from flightlens.operators.series import MAX_SLICES_SETTING, MIN_SLICE_ROWS_SETTING
from flightlens.plans.warehouse import Warehouse
from flightlens.session import build_session
from tests.building import settings, write_dirty_copy


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"set TEST_DATA_DIR to the folder that holds {scale}", returncode=4)
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    """Spark session in a zone with a half-hour offset and DST, to expose time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy of the tiny dataset with extra nulls, duplicate polls and skewed keys."""
    dirty_dir = tmp_path_factory.mktemp("odd")
    write_dirty_copy(Path(tiny_dir), dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew thresholds so that even a group of a dozen rows counts as a hot key."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "5", MAX_SLICES_SETTING: "10000"}):
        yield
