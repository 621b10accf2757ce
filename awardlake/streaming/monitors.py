"""Stream health monitors for throughput, failures, bursts and schema drift.

Each ``live_`` function returns a ``LiveTable``; call ``run`` to process the backlog or run continuously.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlake.functions.times import truncate_to_minute
from awardlake.operators import transform
from awardlake.operators.records import filter_valid_records, unknown_keys
from awardlake.sources import scratch
from awardlake.sources.tables import read_table_stream
from awardlake.streaming.live_table import LiveTable


def live_traffic(messages: DataFrame, path: str) -> LiveTable:
    """Track message count, bytes, and first and last arrival per partition key and minute."""
    keys = ["window_start", "partition_key"]
    sized_messages = messages.withColumns(
        {
            "window_start": truncate_to_minute("arrived_at"),
            "size": F.octet_length("payload").cast("bigint"),
        }
    )
    minute_stats = sized_messages.groupBy(*keys).agg(
        F.count("*").alias("message_count"),
        F.sum("size").alias("payload_bytes"),
        F.max("size").alias("largest_bytes"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return LiveTable(minute_stats, keys, path)


def sessionize_traffic(traffic: DataFrame) -> DataFrame:
    """Group ``live_traffic`` output into sessions per key, split at gaps of more than a minute.

    Such a gap cannot occur within one minute, so per-minute aggregates can be merged directly. Each
    key therefore contributes one row per minute regardless of volume, whereas a session window would
    shuffle all of its messages to one task.
    """
    key_window = Window.partitionBy("partition_key").orderBy("window_start")
    gap = F.col("first_arrival") - F.lag("last_arrival").over(key_window)
    is_session_start = F.coalesce(gap > F.expr("INTERVAL 60 SECONDS"), F.lit(True))
    sessionized_df = traffic.withColumn("opens", is_session_start).withColumn(
        "burst", F.count_if("opens").over(key_window)
    )
    return (
        sessionized_df.groupBy("partition_key", "burst")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("message_count").alias("message_count"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .drop("burst")
    )


def live_failures(requests: DataFrame, path: str) -> LiveTable:
    """Count total and invalid records in five-minute windows that slide every minute."""
    validated_df = transform.decode_and_validate(
        transform.explode_request_records(requests)
    )
    window_start = F.window("invoked_at", "5 minutes", "1 minute").start.alias(
        "window_start"
    )
    counts = (
        validated_df.select(window_start, "error_type")
        .groupBy("window_start")
        .agg(
            F.count("*").alias("record_count"),
            F.count("error_type").alias("bad_records"),
        )
    )
    return LiveTable(counts, ["window_start"], path)


def live_new_fields(messages: DataFrame, path: str) -> LiveTable:
    """Track each unknown top-level key with its ``first`` message and message count."""
    fields = filter_valid_records(messages, "payload").withColumn(
        "field_name", F.explode(unknown_keys())
    )
    message = F.struct(
        F.col("sequence_number").alias("first_sequence"),
        F.col("arrived_at").alias("first_seen_at"),
        "partition_key",
    )
    field_stats = fields.groupBy("field_name").agg(
        F.min(message).alias("first"), F.count("*").alias("message_count")
    )
    return LiveTable(field_stats, ["field_name"], path)


def _compute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table_stream(spark, data_dir, "stream_messages")
    return live_traffic(messages, scratch.new_scratch_path(spark, "traffic")).run()


def stream_key_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per key and minute in ``stream_messages`` to detect hot keys."""
    return _compute_traffic(spark, data_dir).drop("first_arrival", "last_arrival")


def stream_publish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's bursts in ``stream_messages``, which show when a load has gone idle."""
    return sessionize_traffic(_compute_traffic(spark, data_dir))


def stream_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record error rate of ``transform_requests`` over a five-minute sliding window."""
    requests = read_table_stream(spark, data_dir, "transform_requests")
    window_counts = live_failures(
        requests, scratch.new_scratch_path(spark, "failures")
    ).run()
    return window_counts.withColumn(
        "error_rate", F.col("bad_records") / F.col("record_count")
    )


def stream_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new fields that producers have started sending, which require a new crawl."""
    messages = read_table_stream(spark, data_dir, "stream_messages")
    fields = live_new_fields(messages, scratch.new_scratch_path(spark, "fields")).run()
    return fields.select("field_name", "first.*", "message_count")
