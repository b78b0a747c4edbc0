from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession
from paysieve.ml.bundle import ModelBundle
from paysieve.ml.training_set import TrainingSet
from paysieve.operators import ordering
from paysieve.schemas import LOGISTIC
from paysieve.session import build_session
from paysieve.sources.tables import read_table
from tests import awkward
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose unintended dependencies on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def slice_small_tables() -> Iterator[None]:
    """Lower the slicing threshold so that all but the smallest test tables use the large-table code path."""
    with mock.patch.object(ordering, "MAX_UNSLICED_ROWS", 500):
        yield


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that every lookup table is treated as too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def wide_shuffles(spark: SparkSession) -> Iterator[None]:
    """Use 32 shuffle partitions and disable AQE so that partition coalescing does not hide skew."""
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


@pytest.fixture(scope="session")
def training_set(spark: SparkSession, small_dir: str) -> TrainingSet:
    return TrainingSet.of(read_table(spark, small_dir, "payments"))


@pytest.fixture(scope="session")
def model_location(
    spark: SparkSession,
    training_set: TrainingSet,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    location = str(tmp_path_factory.mktemp("model"))
    ModelBundle.fit(LOGISTIC, training_set.train).save(spark, location)
    return location
