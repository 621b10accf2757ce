"""A file-based message stream between producers and consumers: a Parquet directory with two topics.

Records and unreadable-input notices are written together, so the input is parsed only once.

Any number of streaming or batch producers can share the stream. Each stages its files and then
commits them, at which point every file is named after the next available sequence number. A message's
sequence number is that base plus its row index in the file, so numbering needs no shuffle. The next
number is stored in the stream's manifest, so numbers keep increasing across producers and restarts.
A message that already has a sequence number, such as a redelivery, keeps it.
"""

import logging
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.sources.manifests import Change, Manifest
from awardlake.sources.tables import create_file_stream_reader

log = logging.getLogger(__name__)

TOPIC = "topic"
RECORDS_DIR = "records"
UNREADABLE_FILES_DIR = "unreadable_files"

_SCHEMA = (
    "sequence_number BIGINT, partition_key STRING, payload STRING, arrived_at TIMESTAMP_NTZ, "
    f"published_at TIMESTAMP_NTZ, file_path STRING, position INT, {TOPIC} STRING"
)


class PublishResult(NamedTuple):
    """Counts of published records and of unreadable files or lines."""

    records: int = 0
    unreadable: int = 0

    def report(self, path: str) -> None:
        log.info("Sent %d records to %s", self.records, path)
        if self.unreadable:
            notices_path = f"{path}/{TOPIC}={UNREADABLE_FILES_DIR}"
            log.warning(
                "%d files or lines could not be read; they are listed in %s",
                self.unreadable,
                notices_path,
            )


def hand_over(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    list_pending: Callable[[], list[str]],
) -> PublishResult:
    """Number the pending files in task order and commit them to the stream. ``staging_dir`` must be absolute."""
    manifest = Manifest(spark, path, "producers")
    row_counts = {}

    def build_change(version: int) -> Change:
        row_counts.clear()
        if names := list_pending():
            staged_df = spark.read.schema("position INT").parquet(
                *[f"{staging_dir}/{name}" for name in names]
            )
            count_rows = (
                staged_df.groupBy(F.substring_index("_metadata.file_path", "/", -2))
                .count()
                .collect()
            )
            row_counts.update(sorted(count_rows, key=lambda row: (len(row[0]), row[0])))
        *bases, next_sequence = accumulate(
            row_counts.values(), initial=manifest.read(version - 1).note.get("next", 1)
        )
        added = {
            name: f"{name.partition('/')[0]}/{base:019d}.parquet"
            for name, base in zip(row_counts, bases)
        }
        return Change(staging_dir, added, note={"next": next_sequence})

    manifest.commit(build_change)
    record_count = sum(
        count
        for name, count in row_counts.items()
        if name.startswith(f"{TOPIC}={RECORDS_DIR}/")
    )
    result = PublishResult(record_count, sum(row_counts.values()) - record_count)
    if row_counts:
        result.report(path)
    return result


def _read_topic(reader, path: str, topic: str) -> DataFrame:
    base_sequence = F.substring_index("_metadata.file_name", ".", 1).try_cast("long")
    sequence_number = F.coalesce(
        "sequence_number", base_sequence + F.col("_metadata.row_index")
    )
    messages = reader.schema(_SCHEMA).parquet(path).filter(F.col(TOPIC) == topic)
    return messages.withColumn("sequence_number", sequence_number).drop(TOPIC)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read all records published so far."""
    return _read_topic(spark.read, path, RECORDS_DIR)


def stream_messages(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read published records as a stream. ``options`` are passed to Spark's file source."""
    return _read_topic(create_file_stream_reader(spark, **options), path, RECORDS_DIR)


def with_ordering_sequence(messages: DataFrame) -> DataFrame:
    """Replace ``sequence_number`` with the sort key that live tables use to pick the latest message.

    Files published together are numbered in the order tasks read them, so the key is a struct that
    sorts by arrival time, then by position in the input, and only then by sequence number.
    """
    return messages.withColumn(
        "sequence_number",
        F.struct("arrived_at", "file_path", "position", "sequence_number"),
    )


def read_unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each unreadable input with its failure status and, for JSON Lines, the offending ``line``."""
    notices = _read_topic(spark.read, path, UNREADABLE_FILES_DIR)
    return notices.selectExpr(
        "file_path", "partition_key AS status", "arrived_at", "payload AS line"
    )
