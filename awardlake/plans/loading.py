"""Raw zone loaders other than stream delivery: backfill, deduplicated retries and error replay.

Each loader keeps a ledger of loaded keys inside the zone, so reruns are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions import transport
from awardlake.functions.times import utc_date
from awardlake.operators import publishing, transform
from awardlake.operators.records import with_fields, with_record
from awardlake.sources import files, scratch, zones
from awardlake.sources.manifests import Manifest
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN

RECOVERED = "recovered"


def _load_new_records(
    records: DataFrame,
    dedup_key: Column,
    timestamp_column: str,
    raw_path: str,
    loader: str,
) -> None:
    """Load the records whose ``dedup_key`` was not loaded by a previous run of ``loader``.

    Lines and their keys are committed to the zone atomically. A rerun or a restart after a crash
    therefore creates no duplicates and does not restore records that were since archived or erased.
    """
    spark = records.sparkSession
    ledger_dir = f"_ledgers/{loader}"
    manifest = Manifest(spark, raw_path, loader)
    manifest.finish()
    lines = transform.to_raw_lines(records, timestamp_column, dedup_key.alias("key"))
    if files.exists(spark, f"{raw_path}/{ledger_dir}"):
        lines = lines.join(
            spark.read.schema("key STRING").parquet(f"{raw_path}/{ledger_dir}"),
            "key",
            "anti",
        )
    lines = scratch.materialize(lines, "new-lines")
    staging_path = zones.stage_lines(lines, raw_path)
    if files.list_child_names(spark, staging_path):
        lines.select("key").write.parquet(f"{staging_path}/{ledger_dir}")
        manifest.take(staging_path)


def backfill(source_files: DataFrame, raw_path: str) -> None:
    """Load historical records under their file's modification date, deduplicating files by content."""
    hashed_files = source_files.select("*", publishing.content_digest())
    flagged_files = publishing.with_copy_of(
        scratch.materialize(hashed_files.drop("content"), "digests")
    )
    duplicate_files = scratch.materialize_lookup_table(
        flagged_files.filter("copy_of IS NOT NULL").select("file_path"), "copies"
    )
    records = publishing.source_records(
        hashed_files.join(duplicate_files, "file_path", "anti")
    )
    _load_new_records(
        records,
        F.concat_ws("#", F.hex("digest"), "position"),
        "modified_at",
        raw_path,
        "backfill",
    )


def load_deduplicated(requests: DataFrame, raw_path: str) -> DataFrame:
    """Load the first valid delivery of each record, and return those deliveries."""
    valid_records = transform.filter_valid(
        transform.decode_and_validate(transform.explode_request_records(requests))
    )
    deduplicated = scratch.materialize(
        transform.first_deliveries(valid_records), "first-deliveries"
    )
    fallback_key = F.concat_ws("#", F.lit("at"), "position", "invocation_id")
    _load_new_records(
        deduplicated,
        F.coalesce(F.concat(F.lit("id#"), "record_id"), fallback_key),
        "invoked_at",
        raw_path,
        "retried-calls",
    )
    return deduplicated.select(
        "invocation_id",
        "position",
        "record_id",
        utc_date("invoked_at").alias(DATE_COLUMN),
        "copies",
    )


def read_failures(spark: SparkSession, errors_path: str) -> DataFrame:
    """Read an error zone written by delivery as ``record_id``, ``failed_at`` and ``data`` for replay.

    Rows without an ID use a hash of their values as a surrogate key.
    """
    failures = spark.read.parquet(errors_path).drop("error_type")
    digest = F.sha2(F.to_json(F.struct("*")), 256)
    if "data" in failures.columns:
        columns = F.coalesce("record_id", digest), F.col("invoked_at"), F.col("data")
    else:
        columns = (
            digest,
            F.col("arrived_at"),
            F.expr(transport.encode_base64("payload")),
        )
    return failures.select(*columns).toDF("record_id", "failed_at", "data")


def replay(
    failed_records: DataFrame, raw_path: str, unrecovered_path: str
) -> DataFrame:
    """Reprocess each record's latest failure through the transform and return its status.

    Records that still fail are written to the new directory ``unrecovered_path``, partitioned by status.
    Recovered records are loaded exactly once, even if the replay is repeated.
    """
    validated = transform.decode_and_validate(transform.latest_failures(failed_records))
    results = validated.withColumn("status", F.coalesce("error_type", F.lit(RECOVERED)))
    results = scratch.materialize(results.drop("error_type"), "verdicts")
    is_recovered = F.col("status") == RECOVERED

    results.filter(~is_recovered).drop("payload").write.partitionBy("status").parquet(
        unrecovered_path
    )
    _load_new_records(
        results.filter(is_recovered),
        F.col("record_id"),
        "failed_at",
        raw_path,
        "replay",
    )

    return with_fields(
        with_record(results, "payload"), "payload", ["full_name"]
    ).select(
        "record_id",
        "status",
        F.when(is_recovered, utc_date("failed_at")).alias(DATE_COLUMN),
        "full_name",
        "failures",
    )


def backfill_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``source_files`` into a raw zone and count the records per date and category."""
    raw_path = scratch.new_scratch_path(spark, "raw")
    backfill(read_table(spark, data_dir, "source_files"), raw_path)
    raw_records = with_fields(
        with_record(zones.read_lines(spark, raw_path), "line"), "line", ["category"]
    )
    return raw_records.groupBy(DATE_COLUMN, "category").agg(
        F.count("*").alias("record_count")
    )


def land_retried_records_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``transform_requests`` with retries deduplicated and return the loaded records."""
    requests = read_table(spark, data_dir, "transform_requests")
    return load_deduplicated(requests, scratch.new_scratch_path(spark, "raw"))


def replay_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``failed_records`` and return the status of each record."""
    root = scratch.new_scratch_path(spark, "replay")
    failed_records = read_table(spark, data_dir, "failed_records")
    return replay(failed_records, f"{root}/raw", f"{root}/errors")
