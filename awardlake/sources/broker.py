"""Conversions to and from Spark's Kafka connector schema, for using a broker instead of the message folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.functions.times import as_utc
from awardlake.sources import message_folder

_MAX_PARTITIONS = 2**16


def to_broker_records(messages: DataFrame) -> DataFrame:
    """Convert producer records to ``key`` and ``value`` columns, excluding unreadable-file notices."""
    records = messages.filter(F.col(message_folder.TOPIC) == message_folder.RECORDS_DIR)
    return records.select(
        F.col("partition_key").alias("key"), F.col("payload").alias("value")
    )


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert one topic's records to the message schema used by delivery and the live tables.

    Offsets are only unique within a partition, so the sequence number combines offset and partition.
    Messages with the same key share a partition, which preserves their order.
    """
    return records.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias(
            "sequence_number"
        ),
        F.col("key").cast("string").alias("partition_key"),
        as_utc("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )
