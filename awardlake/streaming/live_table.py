"""A streaming aggregation whose changed groups are upserted into a stored table.

The aggregation has no watermark, so late rows are never dropped. Groups are kept in Spark's state
store, which is partitioned, checkpointed and updated once per batch. As batches commit, executors
read the changed groups through Spark's state data source and upsert them, so no rows are collected
to the driver. The table records the last applied batch ID, so a restart never applies a batch twice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from awardlake.sources import files
from awardlake.sources.upsert_table import UpsertTable
from awardlake.streaming import runner

# Spark retains state changes for the last 100 batches. A table lagging beyond this limit is fully refreshed.
_MAX_BATCHES_BEHIND = 50


class LiveTable:
    """Incrementally materializes ``aggregated_df``, grouped by ``keys``, under ``path``.

    Each measure must be a single ``count``, ``sum``, ``min`` or ``max``, so that its state equals its
    value, and measures must be distinct. ``filter_fn`` can filter changed groups before they are stored.
    """

    def __init__(
        self,
        aggregated_df: DataFrame,
        keys: Sequence[str],
        path: str,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.aggregate = aggregated_df
        self.keep = filter_fn
        self.spark = aggregated_df.sparkSession
        self.checkpoint = f"{path}/checkpoint"
        self.table = UpsertTable(
            self.spark, f"{path}/table", aggregated_df.schema, keys
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the aggregation query. The stored table is updated only when ``sync`` is called."""
        writer = self.aggregate.writeStream.format("noop").outputMode("update")
        with runner.use_rocksdb_state(self.spark):
            return runner.start(
                writer.option("checkpointLocation", self.checkpoint), interval
            )

    def run(self, interval: str | None = None, poll_seconds: float = 1) -> DataFrame:
        """Process and sync the backlog, keep running if ``interval`` is set, and return the table."""
        query = self.start(interval)
        try:
            while not query.awaitTermination(poll_seconds):
                self.sync()
        finally:
            query.stop()
        self.sync()
        return self.read()

    def sync(self) -> None:
        """Store the groups changed by batches committed since the last sync."""
        committed_batch_id = max(
            map(int, files.list_child_names(self.spark, f"{self.checkpoint}/commits")),
            default=-1,
        )
        synced_batch_id = self.table.note().get("batch", -1)
        if committed_batch_id <= synced_batch_id:
            return
        state_reader = self.spark.read.format("statestore")
        commit_metadata = {"batch": committed_batch_id}
        if (
            synced_batch_id < 0
            or committed_batch_id - synced_batch_id > _MAX_BATCHES_BEHIND
        ):
            self.table.replace(
                self._groups(
                    state_reader.load(self.checkpoint, batchId=committed_batch_id)
                ),
                commit_metadata,
            )
        else:
            changes_df = state_reader.load(
                self.checkpoint,
                readChangeFeed=True,
                changeStartBatchId=synced_batch_id + 1,
                changeEndBatchId=committed_batch_id,
            )
            latest_df = changes_df.groupBy("key").agg(
                F.max_by("value", "batch_id").alias("value")
            )
            self.table.upsert(self._groups(latest_df), commit_metadata)

    def read(self) -> DataFrame:
        return self.table.read()

    def _groups(self, state_df: DataFrame) -> DataFrame:
        # The state store names measures after their aggregate function. Spark confuses duplicate
        # field names when it prunes a struct, so rename them by position first.
        measure_schema = StructType(
            self.aggregate.schema.fields[len(self.table.keys) :]
        )
        renamed_df = state_df.select(
            "key", F.col("value").cast(measure_schema.toNullable()).alias("value")
        )
        return self.keep(
            renamed_df.select("key.*", "value.*").toDF(*self.aggregate.columns)
        )
