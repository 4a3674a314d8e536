"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.tables import write_table
from wattwarden.sources import buckets

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # A time zone with a half-hour offset and DST exposes any reliance on the session being in UTC.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The remaining settings reduce the overhead of running thousands of tiny jobs.
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


def data_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create the local SparkSession shared by all tests."""
    session = SparkSession.builder.master("local[*]").config(map=SETTINGS).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the sample dataset with 100 consumers."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the sample dataset with 1,000 consumers."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the synthetic edge-case tables to a temporary directory and return its path."""
    output_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward.tables().items():
        write_table(output_dir, table, rows)
    awkward.write_export(output_dir)
    return str(output_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle, as they do when both sides are large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_buckets(monkeypatch):
    """Reduce the bucket and row group sizes so that small tables get the same layout as large ones."""
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 48 << 10)
    monkeypatch.setattr(buckets, "ROW_GROUP_BYTES", 4 << 10)
