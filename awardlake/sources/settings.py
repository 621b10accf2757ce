"""Default session settings that some jobs apply while they run, and that a user can override."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from awardlake.sources import files

# The JVM never JIT-compiles methods over 8,000 bytes, so Spark should split generated code beyond that size.
WIDE_ROW_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Keep streaming state off the heap and checkpoint only its changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Delete shuffle files as soon as the result is written instead of waiting for driver garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def preferring(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in ``wanted`` that are not already set on the session."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def local_listing_conf(spark: SparkSession, path: str) -> AbstractContextManager[None]:
    """Temporarily raise the parallel partition discovery threshold if ``path`` is local.

    Spark launches a job to list more than 32 directories, which on a local disk takes far longer
    than the listing itself.
    """
    is_local_path = files.qualify_path(spark, path).startswith("file:")
    return preferring(
        spark,
        (
            {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
            if is_local_path
            else {}
        ),
    )
