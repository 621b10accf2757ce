"""Batch producer that publishes each input record in full, with its category as the partition key."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.times import utc_now
from awardlake.operators import publishing
from awardlake.operators.large_arrays import SplitConfig
from awardlake.operators.records import key_count, with_fields, with_record
from awardlake.sources import files, manifests, message_folder, scratch, zones
from awardlake.sources.drop_folder import (
    ARRAYS,
    FILE_SIZE,
    LINES,
    PACKED,
    read_array_chunks,
    read_source_files,
    find_skipped_files,
)
from awardlake.sources.message_folder import TOPIC, PublishResult
from awardlake.sources.tables import read_table, table_path


def send(messages: DataFrame, stream_path: str) -> PublishResult:
    """Append messages to the message folder, which assigns a ``sequence_number`` to those without one.

    Messages are written without a shuffle. Repartitioning by key would limit parallelism to the
    number of categories.
    """
    return _send_atomically(messages.sparkSession, [messages], stream_path)


def _send_atomically(
    spark: SparkSession, batches: Iterable[DataFrame], stream_path: str
) -> PublishResult:
    zones.require_non_streaming_path(spark, stream_path)
    staging_path = files.qualify_path(spark, manifests.new_staging_path(stream_path))
    for messages in batches:
        messages.write.partitionBy(TOPIC).parquet(staging_path, "append")
    return message_folder.hand_over(
        spark,
        stream_path,
        staging_path,
        lambda: files.list_data_files(spark, staging_path),
    )


def publish(
    spark: SparkSession,
    input_path: str,
    stream_path: str,
    layout: str = ARRAYS,
    splitting: SplitConfig = SplitConfig(),
) -> PublishResult:
    """Publish the files under ``input_path`` to the message folder ``stream_path``.

    Standalone JSON array files can be any size: ``splitting`` controls which are split across tasks.
    """

    def iter_batches() -> Iterator[DataFrame]:
        source_df = read_source_files(spark, input_path, layout)
        if layout == LINES:
            yield publishing.line_messages_and_notices(source_df)
        elif layout == PACKED:
            yield from publishing.iter_message_batches(source_df)
        else:
            yield from publishing.iter_message_batches(
                source_df.filter(F.col(FILE_SIZE) <= splitting.whole_bytes)
            )
            if not (
                chunks := read_array_chunks(spark, input_path, splitting.whole_bytes)
            ).isEmpty():
                yield publishing.large_array_messages(chunks, splitting)
        if layout != PACKED:
            notice_columns = {
                "arrived_at": utc_now(),
                "published_at": utc_now(),
                TOPIC: F.lit(message_folder.UNREADABLE_FILES_DIR),
            }
            yield find_skipped_files(spark, input_path, layout).toDF(
                "file_path", "partition_key"
            ).withColumns(notice_columns)

    return _send_atomically(spark, iter_batches(), stream_path)


def publish_in_order(source_files: DataFrame, stream_path: str) -> PublishResult:
    """Publish whole files at their modification time, with sequence numbers ordered by time, path and position.

    This requires a global sort. Messages are materialized first so that its sampling pass does not reparse files.
    """
    messages = scratch.materialize(
        publishing.messages_and_notices(source_files, at_file_time=True), "messages"
    )
    return send(
        messages.orderBy(TOPIC, "arrived_at", "file_path", "position"), stream_path
    )


def publish_new_awards(
    source_files: DataFrame, laureates: DataFrame, stream_path: str
) -> PublishResult:
    """Publish one record per award not already in the lake, so reruns do not inflate counts."""
    new_awards = publishing.find_new_awards(
        publishing.source_records(source_files), laureates
    )
    return send(publishing.to_messages(new_awards), stream_path)


def publish_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``source_files`` and return the messages visible to a consumer."""
    stream_path = scratch.new_scratch_path(spark, "stream")
    publish(spark, table_path(data_dir, "source_files"), stream_path, PACKED)
    messages = with_record(message_folder.read_messages(spark, stream_path), "payload")
    return messages.select(
        "file_path", "position", "partition_key", key_count(), "payload"
    )


def publish_only_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the awards in ``source_files`` that are missing from ``laureates``."""
    stream_path = scratch.new_scratch_path(spark, "stream")
    publish_new_awards(
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "laureates"),
        stream_path,
    )
    messages = with_record(message_folder.read_messages(spark, stream_path), "payload")
    return with_fields(messages, "payload", publishing.AWARD_KEYS).select(
        *publishing.AWARD_KEYS, "file_path", "position", "partition_key"
    )


def field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's send log: each record's year, category and name, with defaults applied."""
    records = publishing.source_records(read_table(spark, data_dir, "source_files"))
    return publishing.with_defaulted_fields(records).select(
        "file_path", "position", *publishing.DEFAULTS
    )
