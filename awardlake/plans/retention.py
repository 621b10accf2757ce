"""Retention policy for the raw table: keep recent date partitions and archive the rest."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.quoting import identifier
from awardlake.operators.records import KNOWN_KEYS, with_error_type
from awardlake.plans.crawler import RawCrawler, create_scratch_crawler
from awardlake.sources import catalog, files, scratch, zones
from awardlake.sources.datasets import DEFAULT_PARTITION_NAME
from awardlake.sources.manifests import Manifest
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN

RETAINED_DAYS = 30


def archive_expired_partitions(
    crawler: RawCrawler,
    archive_path: str,
    days: int = RETAINED_DAYS,
    end_date: str | None = None,
) -> list[str]:
    """Archive partitions older than the retention window and return their dates.

    The window covers ``days`` days ending on ``end_date``, which defaults to the latest partition.
    Each partition is dropped from the catalog before its files are moved, unchanged, to the matching
    archive directory. The operation is idempotent, and rerunning it completes an interrupted run.
    """
    crawler.crawl()
    if not (
        window_end := end_date
        or max(set(crawler.dates()) - {DEFAULT_PARTITION_NAME}, default=None)
    ):
        return []
    window_start = str(
        datetime.date.fromisoformat(window_end) - datetime.timedelta(days - 1)
    )
    expired_dates = [
        date for date in zones.dates(crawler.spark, crawler.path) if date < window_start
    ]
    expired_files = zones.files_of(crawler.spark, crawler.path, expired_dates)
    catalog.drop_partitions(
        crawler.spark,
        crawler.name,
        [DATE_COLUMN],
        [(date,) for date in crawler.dates() if date < window_start],
    )
    Manifest(crawler.spark, crawler.path, "retention").take(
        removed=expired_files, retired=archive_path
    )
    crawler.crawl()
    return sorted(set(map(zones.date_of, expired_files)))


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived lines, returning an empty DataFrame if the archive does not exist yet."""
    return zones.read_lines(
        spark, archive_path, None if files.exists(spark, archive_path) else []
    )


def maintain_raw_table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest date of ``raw_lines``, apply retention and report the state of each partition."""
    crawler = create_scratch_crawler(spark)
    archive_path = scratch.new_scratch_path(spark, "archive")
    lines = read_table(spark, data_dir, "raw_lines").select("line", DATE_COLUMN)
    records = scratch.materialize(
        with_error_type(lines, "line").filter(F.isnull("error_type")), "records"
    )
    latest_date = records.agg(F.max(DATE_COLUMN)).first()[0] or ""

    zones.append_lines(records.filter(F.col(DATE_COLUMN) < latest_date), crawler.path)
    crawler.crawl()
    dates_before = crawler.dates()
    zones.append_lines(records.filter(F.col(DATE_COLUMN) == latest_date), crawler.path)
    archive_expired_partitions(crawler, archive_path)

    name_column = crawler.column_of(KNOWN_KEYS["full_name"])
    has_name = F.isnotnull(identifier(name_column)) if name_column else F.lit(False)
    retained = spark.table(crawler.name).select(
        DATE_COLUMN, F.lit(True).alias("retained"), has_name.alias("named")
    )
    all_rows = retained.union(
        read_archive(spark, archive_path).select(
            DATE_COLUMN, F.lit(False), F.lit(False)
        )
    )
    return all_rows.groupBy(DATE_COLUMN).agg(
        F.col(DATE_COLUMN).isin(dates_before).alias("listed_before"),
        F.col(DATE_COLUMN).isin(crawler.dates()).alias("listed_after"),
        F.count_if("retained").alias("table_rows"),
        F.count_if("named").alias("named_rows"),
        F.count_if(~F.col("retained")).alias("archived_records"),
    )
