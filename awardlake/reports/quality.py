"""Data quality checks for the source files and the rows that feed the summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.text import is_non_empty, is_missing
from awardlake.functions.times import date_range_aggregates
from awardlake.functions.years import decade, year_number
from awardlake.operators import publishing
from awardlake.operators.publishing import AWARD_KEYS
from awardlake.sources import scratch
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN


def check_source_files(source_files: DataFrame) -> DataFrame:
    """Report each file's validation status, record and skipped counts, and the file it duplicates, if any."""
    element_count = F.coalesce(F.array_size("records"), F.lit(0)).cast("bigint")
    record_count = F.coalesce(F.array_size(F.array_compact("records")), F.lit(0)).cast(
        "bigint"
    )
    status = F.coalesce("problem", F.when(element_count == 0, "empty").otherwise("ok"))
    checked_files = publishing.with_file_records(source_files).select(
        "file_path",
        "modified_at",
        publishing.content_digest(),
        status.alias("status"),
        record_count.alias("record_count"),
        (element_count - record_count).alias("skipped_elements"),
    )
    return publishing.with_copy_of(
        scratch.materialize(checked_files, "checked-files")
    ).select("file_path", "status", "record_count", "skipped_elements", "copy_of")


def check_rows(laureates: DataFrame, rejects_path: str) -> DataFrame:
    """Count rule violations per date, and write invalid rows and their failed rules to ``rejects_path``."""
    rules = {
        "bad_year": year_number("year").isNull(),
        "missing_category": is_missing("category"),
        "missing_name": is_missing("full_name"),
        "missing_sex": is_missing("sex"),
        "missing_country": is_missing("birth_country"),
    }
    flagged_rows = laureates.withColumns(rules)
    is_invalid = F.greatest(*rules)
    failed_rules = F.array_compact(
        F.array(*[F.when(F.col(rule), rule) for rule in rules])
    )
    rejects = flagged_rows.filter(is_invalid).select(
        *laureates.columns, failed_rules.alias("broken_rules")
    )
    rejects.write.parquet(rejects_path)
    return flagged_rows.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(rule).alias(rule) for rule in rules],
        F.count_if(~is_invalid).alias("clean_rows"),
    )


def find_duplicate_awards(laureates: DataFrame) -> DataFrame:
    """Find awards with duplicate records and flag those that conflict on sex or birth country."""
    awards = (
        laureates.filter(is_non_empty("full_name"))
        .groupBy(*AWARD_KEYS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(DATE_COLUMN).alias("landing_dates"),
            *date_range_aggregates(DATE_COLUMN),
            F.count_distinct(F.struct("sex", "birth_country")).alias("versions"),
        )
    )
    return awards.filter("copies > 1").withColumn("conflicting", F.col("versions") > 1)


def summarize_year_parsing(laureates: DataFrame) -> DataFrame:
    """Return each distinct raw year value with its parsed number, decade and row count."""
    year_counts = laureates.groupBy("year").agg(F.count("*").alias("row_count"))
    return year_counts.select(
        "year",
        year_number("year").alias("year_number"),
        decade("year").alias("decade"),
        "row_count",
    )


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``source_files`` before they are published."""
    return check_source_files(read_table(spark, data_dir, "source_files"))


def validate_laureate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures in ``laureates`` per processing date and write out the rejected rows."""
    return check_rows(
        read_table(spark, data_dir, "laureates"),
        scratch.new_scratch_path(spark, "rejects"),
    )


def repeated_award_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate awards in ``laureates``, which inflate the summary counts."""
    return find_duplicate_awards(read_table(spark, data_dir, "laureates"))


def year_to_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-decade mapping for ``laureates``, including unparseable years."""
    return summarize_year_parsing(read_table(spark, data_dir, "laureates"))
