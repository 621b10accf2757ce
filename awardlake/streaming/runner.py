"""Helpers for starting and awaiting streaming queries.

Jobs use only Spark's built-in sinks, so progress, state and output are committed in the JVM and no
micro-batch blocks on a Python callback.
"""

import threading
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from awardlake.sources import settings

# A cluster may still be acquiring its executors when a query starts.
_MIN_CLUSTER_STATE_PARTITIONS = 200


def get_num_state_partitions(spark: SparkSession) -> int:
    cores = spark.sparkContext.defaultParallelism
    return (
        cores if settings.is_local(spark) else max(cores, _MIN_CLUSTER_STATE_PARTITIONS)
    )


def use_rocksdb_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in this context, with one partition per core by default.

    The number of state partitions is fixed on a query's first run, and AQE does not coalesce them.
    """
    partition_conf = {
        "spark.sql.shuffle.partitions": str(get_num_state_partitions(spark))
    }
    return settings.preferring(spark, settings.ROCKSDB_STATE_CONF | partition_conf)


def start(writer: DataStreamWriter, interval: str | None = None) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes the available data and stops if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def run(
    *writers: DataStreamWriter,
    interval: str | None = None,
    meanwhile: Callable[[bool], object] | None = None,
    stop: threading.Event | None = None,
) -> list[StreamingQuery]:
    """Run queries concurrently until they finish or ``stop`` is set. If one fails, stop the rest and raise its error.

    The ``meanwhile`` callback is invoked about once a second with whether any query has made progress.
    """
    queries = []
    progress_timestamps = [None] * len(writers)
    try:
        for writer in writers:
            queries.append(start(writer, interval))
        active_queries = queries
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(1)
        ]:
            if stop and stop.is_set():
                break
            if meanwhile:
                previous_timestamps, progress_timestamps = progress_timestamps, [
                    getattr(query.lastProgress, "timestamp", None) for query in queries
                ]
                meanwhile(progress_timestamps != previous_timestamps)
    finally:
        for query in queries:
            query.stop()
    return queries


def run_and_finalize(
    *writers: DataStreamWriter,
    settle: Callable[[], object],
    interval: str | None = None,
) -> None:
    """Run the queries, calling ``settle`` to finalize output left by an earlier run and committed by each micro-batch."""
    settle()
    run(
        *writers,
        interval=interval,
        meanwhile=lambda has_progressed: has_progressed and settle(),
    )
    settle()
