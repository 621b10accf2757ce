"""Audit reports for the producer-to-raw-zone path: routing, late arrivals and failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.times import millis_between, utc_date
from awardlake.operators import transform
from awardlake.operators.publishing import routing_key
from awardlake.operators.records import with_fields, with_record
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN


def audit_routing(messages: DataFrame) -> DataFrame:
    """Count messages by actual routing key and the key expected from their payload."""
    records = with_fields(with_record(messages, "payload"), "payload", ["category"])
    expected_key = F.when(F.isnull("error_type"), routing_key()).alias("expected_key")
    # Deduplicate redeliveries by sequence number to avoid shuffling payloads.
    key_counts = records.groupBy("partition_key", expected_key).agg(
        F.count_distinct("sequence_number").alias("message_count"),
        F.min("sequence_number").alias("first_sequence"),
    )
    status = (
        F.when(F.isnull("expected_key"), "unreadable")
        .when(F.col("expected_key") == F.col("partition_key"), "match")
        .otherwise("mismatch")
    )
    return key_counts.select(
        "partition_key",
        "expected_key",
        status.alias("status"),
        "message_count",
        "first_sequence",
    )


def arrival_delays(requests: DataFrame) -> DataFrame:
    """Compute each record's delay between arrival and transform, without reading its payload."""
    arrivals = requests.select(
        "invoked_at", F.explode("records.arrived_at").alias("arrived_at")
    )
    return arrivals.select(
        F.col("arrived_at").cast("date").alias("arrival_date"),
        F.col("invoked_at").cast("date").alias(DATE_COLUMN),
        millis_between("arrived_at", "invoked_at").alias("delay_ms"),
    )


def count_late_arrivals(requests: DataFrame) -> DataFrame:
    """Count records by arrival date and the date partition they are written to."""
    date_counts = (
        arrival_delays(requests)
        .groupBy("arrival_date", DATE_COLUMN)
        .agg(
            F.count("*").alias("record_count"), F.max("delay_ms").alias("max_delay_ms")
        )
    )
    return date_counts.select(
        utc_date("arrival_date").alias("arrival_date"),
        utc_date(DATE_COLUMN).alias(DATE_COLUMN),
        F.datediff(date_counts[DATE_COLUMN], date_counts["arrival_date"]).alias(
            "days_late"
        ),
        "record_count",
        "max_delay_ms",
    )


def summarize_failures(failed_records: DataFrame) -> DataFrame:
    """Count failures, distinct records and records recoverable by replay, per day and error type."""
    keys = ["failure_date", "error_type"]
    validated = transform.decode_and_validate(
        failed_records.withColumnRenamed("error_type", "folder")
    )
    # Deduplicate on a hash of the payload, since the payload accounts for most of the row size.
    failures = validated.select(
        utc_date("failed_at").alias("failure_date"),
        F.col("folder").alias("error_type"),
        "record_id",
        "attempts_made",
        "arrived_at",
        "failed_at",
        "error_message",
        F.unhex(F.sha2("data", 256)).alias("digest"),
        F.isnull(validated["error_type"]).alias("good"),
    ).distinct()

    record_stats = failures.groupBy(*keys, "record_id").agg(
        F.count("*").alias("failures"),
        F.max("good").alias("good"),
        F.max("attempts_made").alias("attempts"),
    )
    totals = record_stats.groupBy(*keys).agg(
        F.sum("failures").alias("failures"),
        F.count("*").alias("record_count"),
        F.count_if("good").alias("recoverable"),
        F.max("attempts").alias("max_attempts"),
    )
    # Rank null messages last instead of filtering them out, so both branches reuse the same shuffle.
    message_counts = failures.groupBy(*keys, "error_message").count()
    sort_key = F.struct(F.isnull("error_message"), -F.col("count"), "error_message")
    top_messages = message_counts.groupBy(*keys).agg(
        F.min_by("error_message", sort_key).alias("top_message")
    )
    return totals.join(top_messages, keys)


def routing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misrouted and unreadable messages in ``stream_messages``."""
    return audit_routing(read_table(spark, data_dir, "stream_messages"))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date partitions that ``transform_requests`` records land in, by arrival date."""
    return count_late_arrivals(read_table(spark, data_dir, "transform_requests"))


def error_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error zone table ``failed_records`` by day and error type."""
    return summarize_failures(read_table(spark, data_dir, "failed_records"))
