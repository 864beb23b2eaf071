"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    # Start Spark outside the repository so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return shop.write_tables(tmp_path_factory.mktemp("messy"), shop.messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shop.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(shop.messy_tables(), [])
    )
