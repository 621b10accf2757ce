"""Compact the raw zone's small files within each date partition, and overwrite partitions with corrections.

Loaders can run concurrently with either operation, but only one job at a time may remove files from a
zone. New files are moved in just before the old ones are moved out, so a reader can briefly see both.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlake.operators.groups import with_prefix_sums
from awardlake.sources import manifests, scratch, zones
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN

TARGET_FILE_BYTES = 32 * 1024 * 1024

# With at least this many lines per file, hash variance will not push a file to twice its target size.
_LINES_PER_FILE = 128
_FILES_PER_TASK = 16

_LINE_BYTES_SQL = "octet_length(line) + 1L"


def compact(
    lines_df: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write ``lines_df`` unchanged to the new directory ``path``; return ``files_before`` per date.

    Each date gets one file per ``target_bytes``, none over twice that size unless it holds a single line.
    Each line is assigned a byte offset within its date, and files are split at multiples of the target.
    Long lines are packed first, at exact offsets. All other lines are hashed into the remaining range,
    which avoids a sort and evenly distributes skewed dates, very large files and duplicate lines.
    """
    spark = lines_df.sparkSession
    sized_df = lines_df.withColumn("size", F.expr(_LINE_BYTES_SQL))
    is_long = F.col("size") > target_bytes // _LINES_PER_FILE
    date_stats_df = sized_df.groupBy(DATE_COLUMN).agg(
        F.count_distinct("file_name").alias("files_before"),
        F.sum(F.when(is_long, F.col("size")).otherwise(0)).alias("long_bytes"),
        F.sum("size").alias("all_bytes"),
    )
    date_stats_df = scratch.materialize_lookup_table(date_stats_df, "date-sizes")
    size_stats = date_stats_df.agg(
        F.max("long_bytes"), F.max("all_bytes"), F.sum("all_bytes")
    ).first()
    max_long_bytes, max_date_bytes, total_bytes = (size or 0 for size in size_stats)

    hashed_offset = F.pmod(
        F.xxhash64("file_name", "line_number"), F.expr("all_bytes - long_bytes")
    )
    offsets_df = sized_df.filter(~is_long).join(date_stats_df, DATE_COLUMN)
    offsets_df = offsets_df.select(
        DATE_COLUMN, "line", (F.col("long_bytes") + hashed_offset).alias("offset")
    )
    if max_long_bytes:
        # Sort longest first, so that a line larger than the target gets its own file.
        long_lines_df = sized_df.filter(is_long).withColumn("shortness", -F.col("size"))
        sort_columns = ["shortness", "file_name", "line_number"]
        packed_df = with_prefix_sums(
            long_lines_df, [DATE_COLUMN], sort_columns, {"offset": F.col("size")}
        )
        offsets_df = offsets_df.union(packed_df.select(DATE_COLUMN, "line", "offset"))

    # A task writes one file per date, so the files of one date must go to different tasks.
    min_tasks = max(max_date_bytes, total_bytes // _FILES_PER_TASK) // target_bytes + 1
    num_tasks = max(min_tasks, spark.sparkContext.defaultParallelism)
    task_id = F.pmod(
        F.expr(f"offset DIV {target_bytes}") + F.hash(DATE_COLUMN), F.lit(num_tasks)
    ).cast("int")
    repartitioned_df = offsets_df.select(
        DATE_COLUMN, "line", task_id.alias("task")
    ).repartitionById(num_tasks, "task")
    repartitioned_df.select(
        DATE_COLUMN, _line_with_escaped_bom().alias("line")
    ).write.partitionBy(DATE_COLUMN).text(path)
    return date_stats_df.select(DATE_COLUMN, "files_before")


def compact_zone(
    spark: SparkSession,
    path: str,
    archive_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact each date's files of under half the target size in place; return the compacted dates.

    Larger files are not read. The replaced files are moved to ``archive_path``. No line changes, so the
    crawler does not need to recount them.
    """
    manifests.positions(spark, path)
    if (
        DATE_COLUMN
        not in (files_df := spark.read.format("binaryFile").load(path)).columns
    ):
        return []
    small_files_df = files_df.filter(F.col("length") < target_bytes // 2).select(
        DATE_COLUMN, zones.relative_file_path().alias("name")
    )
    fragmented_dates_df = (
        small_files_df.groupBy(DATE_COLUMN).count().filter("count > 1")
    )
    if file_names := sorted(
        row.name
        for row in small_files_df.join(
            fragmented_dates_df, DATE_COLUMN, "semi"
        ).collect()
    ):
        compact(
            zones.read_lines_with_blocks(spark, path, file_names),
            staging_path := manifests.new_staging_path(path),
            target_bytes,
        )
        run_archive_path = f"{archive_path}/{uuid.uuid4().hex}"
        manifests.Manifest(spark, path, "compaction").take(
            staging_path, file_names, run_archive_path, same_rows=True
        )
    return sorted(set(map(zones.date_of, file_names)))


def overwrite_date_partitions(
    lines_df: DataFrame, path: str, archive_path: str
) -> list[str]:
    """Overwrite the date partitions at ``path`` that appear in ``lines_df``; return those dates."""
    spark = lines_df.sparkSession
    staging_path = zones.stage_lines(lines_df, path)
    manifests.positions(spark, path)
    dates = zones.dates(spark, staging_path)
    run_archive_path = f"{archive_path}/{uuid.uuid4().hex}"
    manifests.Manifest(spark, path, "correction").take(
        staging_path, zones.files_of(spark, path, dates), run_archive_path
    )
    return dates


def _line_with_escaped_bom() -> Column:
    """Prepend an extra byte-order mark if a file's first line starts with one, since readers strip the first."""
    has_bom = zones.starts_with_bom()
    is_first = (
        F.row_number().over(Window.partitionBy(DATE_COLUMN, "task").orderBy(has_bom))
        == 1
    )
    escaped_line = F.concat(F.lit(zones.BYTE_ORDER_MARK), "line")
    return F.when(is_first & has_bom, escaped_line).otherwise(F.col("line"))


def compute_zone_stats(lines_df: DataFrame) -> DataFrame:
    """Count files, lines, distinct lines and bytes per date."""
    digests_df = lines_df.select(
        DATE_COLUMN,
        "file_name",
        F.expr(_LINE_BYTES_SQL).alias("size"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
    )
    return digests_df.groupBy(DATE_COLUMN).agg(
        F.count_distinct("file_name").alias("files_after"),
        F.count("*").alias("line_count"),
        F.count_distinct("digest").alias("distinct_lines"),
        F.sum("size").alias("byte_count"),
    )


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact ``raw_lines`` and return each date's original file count and post-compaction statistics."""
    path = scratch.new_scratch_path(spark, "compacted")
    files_before_df = compact(read_table(spark, data_dir, "raw_lines"), path)
    return files_before_df.join(
        compute_zone_stats(zones.read_lines(spark, path)), DATE_COLUMN
    )
