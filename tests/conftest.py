from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from channelmill.lake import Lake
from tests.builders import InputTables
from tests.running import TINY_LIMITS, start_session


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--all-jobs",
        action="store_true",
        help="measure every job on hot keys, not one of each shape",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("session"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return lambda scale_factor: f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole groups", "split groups"])
def either_path(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    """Run a test on both the small-data and the hot-key (skew handling) code paths."""
    configure(TINY_LIMITS if request.param == "split groups" else {})


@pytest.fixture
def tables(spark: SparkSession, tmp_path) -> InputTables:
    return InputTables(tmp_path / "tables")


@pytest.fixture
def redelivered(spark: SparkSession, tmp_path) -> InputTables:
    """Return a second set of input tables for a later run against the same lake."""
    return InputTables(tmp_path / "redelivered")


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
