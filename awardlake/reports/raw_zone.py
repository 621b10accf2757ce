"""Raw zone profiling: partition statistics, field names and schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlake.functions.text import normalize_name_column
from awardlake.functions.times import date_range_aggregates
from awardlake.operators import discovery
from awardlake.operators.records import (
    RECORD_COLUMN,
    filter_valid_records,
    with_error_type,
)
from awardlake.sources import scratch
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN


def partition_inventory(lines: DataFrame) -> DataFrame:
    """Count files, lines, valid records and bytes per date partition."""
    file_stats = (
        with_error_type(lines, "line")
        .groupBy(DATE_COLUMN, "file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull("error_type")).alias("records"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
        )
    )
    return file_stats.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("byte_count"),
        F.max("bytes").alias("largest_file_bytes"),
        F.min("bytes").alias("smallest_file_bytes"),
    )


def column_name_mapping(lines: DataFrame) -> DataFrame:
    """Map each top-level key to its normalised column name and flag name collisions."""
    keys = filter_valid_records(lines, "line").select(
        F.explode(F.map_keys(RECORD_COLUMN)).alias("raw_name")
    )
    key_counts = keys.groupBy("raw_name").agg(F.count("*").alias("line_count"))
    mapping = key_counts.select(
        "raw_name",
        normalize_name_column(F.col("raw_name")).alias("column_name"),
        "line_count",
    )
    return mapping.withColumn(
        "collides", F.count("*").over(Window.partitionBy("column_name")) > 1
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Profile the frequency and the first and last seen dates of each top-level key and JSON type."""
    values = discovery.top_level_values(lines.select(DATE_COLUMN, "line"), DATE_COLUMN)
    profile = values.groupBy(
        F.col("key").alias("field_name"), F.col("kind").alias("json_type")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if("is_empty").alias("empty_strings"),
        *date_range_aggregates(DATE_COLUMN),
    )
    profile = scratch.materialize(profile, "field-profile")
    record_count = profile.filter("field_name IS NULL").select("line_count").scalar()
    return profile.filter("field_name IS NOT NULL").withColumn(
        "share", F.col("line_count") / record_count
    )


def nested_paths(lines: DataFrame) -> DataFrame:
    """Profile every JSON path in the records, at any depth, by JSON type."""
    profile = discovery.profile_paths(lines)
    return profile.filter("path <> ''").select(
        "path",
        F.col("kind").alias("json_type"),
        discovery.path_depth().alias("depth"),
        "value_count",
        "line_count",
    )


def raw_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition statistics of ``raw_lines``."""
    return partition_inventory(read_table(spark, data_dir, "raw_lines"))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised column name for each key in ``raw_lines``, with collisions flagged."""
    return column_name_mapping(read_table(spark, data_dir, "raw_lines"))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields of ``raw_lines`` to show schema drift."""
    return field_profile(read_table(spark, data_dir, "raw_lines"))


def nested_field_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full nested schema of ``raw_lines``, with one row per path and JSON type."""
    return nested_paths(read_table(spark, data_dir, "raw_lines"))
