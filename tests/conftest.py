import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = (
        # Allow one retry per task, as on a cluster that loses an executor.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(root / "shared"))
        .config("spark.sql.warehouse.dir", str(root / "warehouse"))
        # Far from UTC and with a DST gap inside the data, to verify that results ignore the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # Listing a local directory on the driver is faster than launching a listing job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
        # Most jobs run on three datasets, so cache the generated code to compile it only once.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Hadoop spawns a process for every local file it creates, and test jobs are short-lived.
        .config(
            "spark.driver.extraJavaOptions",
            "-Djdk.lang.Process.launchMechanism=vfork -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return support.write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return support.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_tables.TABLES, [])
    )
