"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01 or sf0.1) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="snapdelta-tests-")
    session = (SparkSession.builder.master("local[8]").appName("snapdelta-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
