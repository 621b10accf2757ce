"""Scratch storage that is shared by all executors and survives executor loss."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from awardlake.sources import files
from awardlake.sources.settings import is_local

# A materialized table within both limits is broadcast instead of shuffled.
BROADCAST_ROWS = 500_000
BROADCAST_THRESHOLD_BYTES = 16 << 20


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = files.qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/scratch"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, or without that setting in the warehouse."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, to compute them once and truncate their lineage."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_lookup_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the smaller side of a join, and add a broadcast hint if it is small enough.

    Otherwise both join inputs come directly from a shuffle, the plan shape that adaptive query
    execution needs to split a skewed key across tasks.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, purpose)
    lookup_df = _write_and_reload(
        rows.observe(observation, F.count("*").alias("rows")), path
    )
    is_small = (
        observation.get["rows"] <= BROADCAST_ROWS
        and files.total_bytes(spark, path) <= BROADCAST_THRESHOLD_BYTES
    )
    return F.broadcast(lookup_df) if is_small else lookup_df
