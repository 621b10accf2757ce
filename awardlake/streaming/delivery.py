"""Deliver valid stream records to the raw zone and invalid ones to the error zone.

Each zone is written through a spool by its own stateless query, so delivery is exactly-once across
restarts and executor loss, and other loaders can share the zones. Each batch is rebalanced, so a
partition's file count depends on data size rather than task count, and a skewed date is split across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from awardlake.operators import transform
from awardlake.operators.records import key_count, with_fields, with_record
from awardlake.sources import manifests, scratch, zones
from awardlake.sources.tables import read_table_stream
from awardlake.sources.zones import DATE_COLUMN
from awardlake.streaming import runner
from awardlake.streaming.spool import Spool


@dataclass(frozen=True)
class Zones:
    """Output and checkpoint paths for a delivery job."""

    raw: str
    errors: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "Zones":
        return cls(f"{root}/raw", f"{root}/errors", f"{root}/checkpoint")


def _to_valid_lines(validated_df: DataFrame, timestamp_col: str) -> DataFrame:
    return transform.to_raw_lines(transform.filter_valid(validated_df), timestamp_col)


def _get_error_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have an ``error_type``, in their original form."""
    original_df = (
        validated_df.drop("payload") if "data" in validated_df.columns else validated_df
    )
    return original_df.filter(F.isnotnull("error_type")).hint("rebalance", "error_type")


def stage_valid_rows(validated_df: DataFrame, timestamp_col: str, raw_path: str) -> str:
    """Stage the rows that have no ``error_type``, partitioned by the UTC date of ``timestamp_col``."""
    return zones.stage_lines(_to_valid_lines(validated_df, timestamp_col), raw_path)


def stage_error_rows(validated_df: DataFrame, errors_path: str) -> str:
    """Stage the error rows, partitioned by ``error_type``."""
    _get_error_rows(validated_df).write.partitionBy("error_type").parquet(
        staging_path := manifests.new_staging_path(errors_path)
    )
    return staging_path


def stage(validated_df: DataFrame, timestamp_col: str, target: Zones) -> dict[str, str]:
    """Stage a batch for both zones and return a mapping from zone path to staging path."""
    return {
        target.raw: stage_valid_rows(validated_df, timestamp_col, target.raw),
        target.errors: stage_error_rows(validated_df, target.errors),
    }


def _create_spools(spark: SparkSession, target: Zones) -> list[Spool]:
    paths = {"raw": target.raw, "errors": target.errors}
    return [
        Spool(spark, path, target.checkpoint, "delivery", query_name)
        for query_name, path in paths.items()
    ]


def _create_writers(
    validated_df: DataFrame, timestamp_col: str, target: Zones
) -> list[DataStreamWriter]:
    raw_spool, error_spool = _create_spools(validated_df.sparkSession, target)
    lines = _to_valid_lines(validated_df, timestamp_col).hint("rebalance", DATE_COLUMN)
    return [
        raw_spool.writer(lines, "text", DATE_COLUMN),
        error_spool.writer(_get_error_rows(validated_df), "parquet", "error_type"),
    ]


def _run_delivery(
    spark: SparkSession,
    writers: list[DataStreamWriter],
    target: Zones,
    interval: str | None,
) -> None:
    spools = _create_spools(spark, target)
    runner.run_and_finalize(
        *writers,
        settle=lambda: [spool.hand_over() for spool in spools],
        interval=interval,
    )


def create_message_writers(
    messages: DataFrame, target: Zones
) -> list[DataStreamWriter]:
    """Create the raw and error spool writers for any stream with ``payload`` and ``arrived_at`` columns.

    The partition date comes from the arrival time, so a replayed batch writes to the same partitions.
    """
    return _create_writers(transform.validate_payloads(messages), "arrived_at", target)


def deliver_messages(
    messages: DataFrame, target: Zones, interval: str | None = None
) -> None:
    """Deliver the messages received since the last run, and keep running if ``interval`` is set."""
    _run_delivery(
        messages.sparkSession,
        create_message_writers(messages, target),
        target,
        interval,
    )


def deliver_requests(
    requests: DataFrame,
    target: Zones,
    interval: str | None = None,
    timestamp_col: str = "invoked_at",
) -> None:
    """Deliver the base64 records in transform requests, partitioned by invocation date by default."""
    validated_df = transform.decode_and_validate(
        transform.explode_request_records(requests)
    )
    _run_delivery(
        requests.sparkSession,
        _create_writers(validated_df, timestamp_col, target),
        target,
        interval,
    )


def read_failed_messages(spark: SparkSession, path: str) -> DataFrame:
    return zones.read_errors(spark, path, "error_type STRING, payload STRING")


def _read_delivered_records(spark: SparkSession, path: str) -> DataFrame:
    return with_fields(
        with_record(zones.read_lines(spark, path), "line"), "line", ["full_name"]
    )


def summarize_zones(spark: SparkSession, target: Zones) -> DataFrame:
    """Count records and distinct names per partition in both zones."""
    delivered_df = _read_delivered_records(spark, target.raw)
    raw_df = delivered_df.select(
        F.lit("raw").alias("zone"), F.col(DATE_COLUMN).alias("folder"), "full_name"
    )
    failed_df = read_failed_messages(spark, target.errors)
    errors_df = failed_df.select(
        F.lit("errors"), "error_type", F.lit(None).cast("string")
    )
    return (
        raw_df.union(errors_df)
        .groupBy("zone", "folder")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("full_name").alias("distinct_names"),
        )
    )


def deliver_stream_to_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver ``stream_messages`` and return every row as stored in the raw or error zone."""
    target = Zones.under(scratch.new_scratch_path(spark, "delivery"))
    deliver_messages(read_table_stream(spark, data_dir, "stream_messages"), target)
    delivered_df = _read_delivered_records(spark, target.raw).select(
        DATE_COLUMN, "full_name", key_count(), "line"
    )
    failed_df = read_failed_messages(spark, target.errors).withColumnRenamed(
        "payload", "line"
    )
    return delivered_df.unionByName(failed_df, allowMissingColumns=True).select(
        DATE_COLUMN, "error_type", "full_name", "key_count", "line"
    )


def quarantine_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver ``transform_requests`` and return the error zone's records with their original data."""
    target = Zones.under(scratch.new_scratch_path(spark, "delivery"))
    deliver_requests(read_table_stream(spark, data_dir, "transform_requests"), target)
    schema = "invocation_id STRING, position INT, record_id STRING, error_type STRING, data STRING"
    return zones.read_errors(spark, target.errors, schema)
