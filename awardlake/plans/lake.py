"""The end-to-end pipeline, from input files to registered summaries, as one Spark application."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.quoting import identifier
from awardlake.operators import publishing, summaries
from awardlake.operators.records import with_fields
from awardlake.operators.summaries import FIELDS, GENDER, SUMMARIES, TOTAL, Summary
from awardlake.plans import compaction, loading, retention, summary_jobs
from awardlake.plans.crawler import RawCrawler
from awardlake.sources import catalog, files, message_folder, scratch
from awardlake.sources.drop_folder import ARRAYS, PACKED, stream_source_files
from awardlake.sources.tables import read_table, read_table_stream, table_path
from awardlake.streaming import delivery, producer

RAW_TABLE = "laureates"


@dataclass(frozen=True)
class Lake:
    """The directory layout of a lake under a single root."""

    root: str

    @property
    def stream(self) -> str:
        return f"{self.root}/stream"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/{RAW_TABLE}"

    @property
    def errors(self) -> str:
        return f"{self.root}/errors"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive/{RAW_TABLE}"

    @property
    def retired(self) -> str:
        """The directory for raw files superseded by compaction or a correction."""
        return f"{self.root}/retired"

    @property
    def zones(self) -> delivery.Zones:
        return delivery.Zones(self.raw, self.errors, self.progress("delivery"))

    def progress(self, job: str) -> str:
        return f"{self.root}/progress/{job}"

    def crawler(self, spark: SparkSession, database: str) -> RawCrawler:
        return RawCrawler(
            spark, self.raw, database, RAW_TABLE, self.progress("crawler")
        )


def refresh_summaries(
    spark: SparkSession, lake: Lake, database: str, since: str | None = None
) -> list[str]:
    """Refresh the raw table and summaries with data from all loaders, and return the changed dates.

    Summaries are aggregated from the crawler's counts, without rescanning records. If there is no new
    data, no raw files are listed and no summaries are rewritten. ``since`` is passed to ``RawCrawler.crawl``.
    """
    crawler = lake.crawler(spark, database)
    changed_dates = crawler.crawl(since)
    if not files.exists(
        spark, marker_path := f"{lake.progress('summaries')}/{crawler.revision()}"
    ):
        summary_jobs.write_summaries(crawler.counts(), lake.processed)
        files.make_folders(spark, marker_path)
    for summary in SUMMARIES:
        path = files.qualify_path(spark, f"{lake.processed}/{summary.table}")
        table_name = identifier(database, summary.table)
        is_registered = (
            catalog.table_properties(spark, table_name).get(catalog.FOLDER_PROPERTY)
            == path
        )
        if not (
            is_registered and spark.catalog.tableExists(_restored(database, summary))
        ):
            schema = summary.count(crawler.counts(), weight=TOTAL).schema
            summary_jobs.WrittenSummary(summary, path, schema).register(spark, database)
    return changed_dates


def run_pipeline(
    spark: SparkSession,
    input_path: str,
    lake: Lake,
    database: str,
    layout: str = ARRAYS,
    at_file_time: bool = False,
) -> list[str]:
    """Publish, land and catalog records, then build and register summaries; return the dates with new records.

    Stages run sequentially, and any error aborts the run. A rerun processes only new files, so records
    are never double-counted. Records are partitioned by the current date, or by their file's date if
    ``at_file_time`` is set.
    """
    source_files = stream_source_files(spark, input_path, layout)
    producer.publish_new_files(
        source_files, lake.stream, lake.progress("producer"), at_file_time=at_file_time
    )
    delivery.deliver_messages(
        message_folder.stream_messages(spark, lake.stream), lake.zones
    )
    return refresh_summaries(spark, lake, database)


def run_maintenance(
    spark: SparkSession,
    lake: Lake,
    database: str,
    days: int = retention.RETAINED_DAYS,
    through: str | None = None,
) -> None:
    """Compact the raw zone and archive expired partitions. Summaries are updated on the next run."""
    crawler = lake.crawler(spark, database)
    # Crawl before compacting, so that new files do not force a rescan of their whole date partition.
    crawler.crawl()
    compaction.compact_zone(spark, lake.raw, lake.retired)
    retention.archive_expired_partitions(crawler, lake.archive, days, through)


def _restored(database: str, summary: Summary) -> str:
    return identifier(database, f"{summary.table}_restored")


def read_summary(spark: SparkSession, database: str, summary: Summary) -> DataFrame:
    """Read a summary from the catalog, with its original partition values restored."""
    return spark.table(_restored(database, summary))


def count_stages(source_files: DataFrame) -> DataFrame:
    """Count the records a run would publish and the rows each summary would contain."""
    records = with_fields(publishing.source_records(source_files), "payload", FIELDS)
    base_counts = summary_jobs.materialize_base_counts(records)
    stage_counts = base_counts.agg(
        F.lit("published").alias("stage"),
        F.coalesce(F.sum(TOTAL), F.lit(0)).alias("row_count"),
    )
    for summary in SUMMARIES:
        stage_counts = stage_counts.union(
            summary.count(base_counts, weight=TOTAL).agg(
                F.lit(summary.table), F.count("*")
            )
        )
    return stage_counts


def lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on ``source_files`` and read the three summaries from the catalog."""
    lake = Lake(scratch.new_scratch_path(spark, "lake"))
    database = catalog.create_scratch_database(spark)
    run_pipeline(spark, table_path(data_dir, "source_files"), lake, database, PACKED)
    return summaries.union_summaries(
        {summary: read_summary(spark, database, summary) for summary in SUMMARIES}
    )


def lake_from_all_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each of the four loaders twice against one raw zone and return the gender summary."""
    lake = Lake(scratch.new_scratch_path(spark, "lake"))
    database = catalog.create_scratch_database(spark)
    for attempt in (1, 2):
        delivery.deliver_messages(
            read_table_stream(spark, data_dir, "stream_messages"), lake.zones
        )
        loading.backfill(read_table(spark, data_dir, "source_files"), lake.raw)
        failures = read_table(spark, data_dir, "failed_records")
        loading.replay(failures, lake.raw, f"{lake.root}/unrecovered/{attempt}")
        loading.load_deduplicated(
            read_table(spark, data_dir, "transform_requests"), lake.raw
        )
    refresh_summaries(spark, lake, database)
    return read_summary(spark, database, GENDER).select(*GENDER.keys, TOTAL)


def stage_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-stage row counts logged by a run on ``source_files``."""
    return count_stages(read_table(spark, data_dir, "source_files"))
