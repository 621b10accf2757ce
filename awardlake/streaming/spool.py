"""Move streaming query output into shared directories and feed it to batch steps.

Spark's file sink is exactly-once but needs exclusive use of its output directory. Each query
therefore writes to a private *spool* directory, and committed files are moved from there.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from awardlake.sources import files, zones
from awardlake.sources.manifests import Change, Manifest
from awardlake.sources.tables import create_empty_df
from awardlake.streaming import runner

# How long a file stays in the sink's metadata log. A job publishes pending files before restarting its query.
_LOG_RETENTION = "7d"

# Processes one batch and returns a mapping from each zone to the staging directory written for it.
BatchStep = Callable[[DataFrame], Mapping[str, str]]


class Spool:
    """Private sink directory in a ``zone`` for one query of a ``job``. Checkpoints are stored under ``progress``."""

    def __init__(
        self,
        spark: SparkSession,
        zone: str,
        progress: str,
        job: str,
        query_name: str = "checkpoint",
    ):
        zones.require_non_streaming_path(spark, zone)
        job_id = files.get_or_create_text(
            spark, f"{progress}/job", f"{job}-{uuid.uuid4().hex}"
        )
        if (owner := job_id.rpartition("-")[0]) != job:
            raise ValueError(
                f"{progress} holds the progress of a {owner} job, which a {job} job cannot take up"
            )
        self.spark = spark
        self.checkpoint = f"{progress}/{query_name}"
        self.manifest = Manifest(spark, zone, job)
        self._name = f"{job_id}-{query_name}"
        self.folder = files.qualify_path(spark, f"{zone}/_spools/{self._name}")

    def writer(
        self, rows: DataFrame, file_format: str, *partition_cols: str
    ) -> DataStreamWriter:
        writer = rows.writeStream.format(file_format).partitionBy(*partition_cols)
        return writer.options(
            path=self.folder,
            checkpointLocation=self.checkpoint,
            retention=_LOG_RETENTION,
        )

    def waiting(self) -> list[str]:
        """List the committed files still in the spool, excluding orphan files from failed tasks."""
        if not zones.is_streaming_sink(self.spark, self.folder):
            return []
        logged_uris = (
            self.spark.read.format("binaryFile").load(self.folder).inputFiles()
        )
        committed_files = {unquote(uri).partition(self._name)[2] for uri in logged_uris}
        parent_dirs = {name.rpartition("/")[0] for name in committed_files}
        existing_files = {
            f"{parent}/{name}"
            for parent in parent_dirs
            for name in files.list_child_names(self.spark, self.folder + parent)
        }
        return sorted(name[1:] for name in committed_files & existing_files)

    def hand_over(self, path_template: str = "{name}") -> None:
        """Move pending files into the zone, formatting ``path_template`` with the file ``name`` and commit ``number``."""

        def build_change(commit_number: int) -> Change:
            return Change(
                self.folder,
                {
                    name: path_template.format(name=name, number=commit_number)
                    for name in self.waiting()
                },
            )

        self.manifest.commit(build_change)


class Consumer:
    """Consumes a stream at its own pace and applies a ``BatchStep`` to it in numbered batches, stored under ``lots``.

    A step may fail or run twice, but only one attempt's output is committed to the zones. Unlike a
    micro-batch, a batch can be deferred until it reaches a size or age threshold.
    """

    def __init__(self, rows: DataFrame, progress: str, job: str = "consumer"):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.progress = progress
        self.job = job
        self._spool = Spool(self.spark, f"{progress}/lots", progress, job)
        self.writer = self._spool.writer(rows, "parquet")

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def waiting(self) -> DataFrame:
        """Return the rows that have been consumed but not yet assigned to a batch."""
        return self._read(
            [f"{self._spool.folder}/{name}" for name in self._spool.waiting()]
        )

    def lots(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._read(
            [f"{self.progress}/lots/{batch_id}" for batch_id in batch_ids]
        )

    def process(self, step: BatchStep) -> range:
        """Create a batch from the pending rows, process every unfinished batch and return their ids."""
        self._spool.hand_over("{number}/{name}")
        batch_ids = range(
            files.find_last_numbered_child(self.spark, f"{self.progress}/done") + 1,
            self._spool.manifest.finish() + 1,
        )
        for batch_id in batch_ids:
            if not files.exists(
                self.spark, outputs_path := f"{self.progress}/outputs/{batch_id}"
            ):
                files.create_text(
                    self.spark, outputs_path, json.dumps(step(self.lots([batch_id])))
                )
            for zone, staging_path in json.loads(
                files.read_text(self.spark, outputs_path)
            ).items():
                Manifest(self.spark, zone, self.job).take(staging_path)
            files.make_folders(self.spark, f"{self.progress}/done/{batch_id}")
        return batch_ids

    def run(
        self, step: BatchStep = lambda batch_df: {}, interval: str | None = None
    ) -> DataFrame:
        """Process the available data, continuously if ``interval`` is set, and return the rows new to this consumer."""
        batch_ids = []
        runner.run_and_finalize(
            self.writer,
            settle=lambda: batch_ids.extend(self.process(step)),
            interval=interval,
        )
        return self.lots(batch_ids)
