"""Streaming producer that publishes each file in a landing directory exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from awardlake.operators import publishing
from awardlake.sources import message_folder
from awardlake.sources.message_folder import PublishResult
from awardlake.streaming import runner
from awardlake.streaming.spool import Spool


def _spool(source_files: DataFrame, stream_path: str, checkpoint: str) -> Spool:
    return Spool(source_files.sparkSession, stream_path, checkpoint, "producer")


def create_message_writer(
    source_files: DataFrame,
    stream_path: str,
    checkpoint: str,
    at_file_time: bool = False,
) -> DataStreamWriter:
    """Create a writer that spools a message per input record and a notice per unreadable file or line."""
    messages = publishing.input_messages(source_files, at_file_time)
    return _spool(source_files, stream_path, checkpoint).writer(
        messages, "parquet", message_folder.TOPIC
    )


def publish_new_files(
    source_files: DataFrame,
    stream_path: str,
    checkpoint: str,
    interval: str | None = None,
    at_file_time: bool = False,
) -> PublishResult:
    """Publish all unpublished files, and keep watching for new ones if ``interval`` is set."""
    spool, total = _spool(source_files, stream_path, checkpoint), PublishResult()

    def publish_spooled_messages() -> None:
        nonlocal total
        published = message_folder.hand_over(
            spool.spark, stream_path, spool.folder, spool.waiting
        )
        total = PublishResult(
            total.records + published.records, total.unreadable + published.unreadable
        )

    writer = create_message_writer(source_files, stream_path, checkpoint, at_file_time)
    runner.run_and_finalize(writer, settle=publish_spooled_messages, interval=interval)
    return total


def count_by_key(messages: DataFrame) -> DataFrame:
    """Count published messages and distinct source files per partition key."""
    return messages.groupBy("partition_key").agg(
        F.count("*").alias("message_count"),
        F.count_distinct("file_path").alias("file_count"),
    )
