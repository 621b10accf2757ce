"""Update summaries incrementally by processing date, without recomputing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from awardlake.operators.groups import join_null_safe
from awardlake.operators.summaries import COUNTRY, GENDER, TOTAL, Summary
from awardlake.sources import datasets, files, scratch
from awardlake.sources.reruns import Dataset
from awardlake.sources.tables import read_table
from awardlake.sources.upsert_table import UpsertTable
from awardlake.sources.zones import DATE_COLUMN


class IncrementalSummary:
    """A persisted summary that tracks which processing dates have been merged.

    The dates are committed atomically with the counts, so merging a date again is a no-op.
    Merge a date only after all of its rows have landed.
    """

    def __init__(self, spark: SparkSession, summary: Summary, path: str):
        key_fields = [StructField(key, StringType()) for key in summary.keys]
        self.spark = spark
        self.summary = summary
        self.path = path
        self.counts = UpsertTable(
            spark,
            path,
            StructType([*key_fields, StructField(TOTAL, LongType())]),
            summary.keys,
        )

    def merge(self, df: DataFrame) -> list[str]:
        """Upsert the counts for dates that have not been merged yet, and return those dates."""
        merged_versions = self.counts.note().get("versions", {})
        new_dates_df = (
            df.select(DATE_COLUMN)
            .distinct()
            .filter(~F.col(DATE_COLUMN).isin(list(merged_versions)))
        )
        dates = sorted(row[DATE_COLUMN] for row in new_dates_df.collect())
        if dates:
            keys = self.summary.keys
            new_counts = self.summary.count(df.filter(F.col(DATE_COLUMN).isin(dates)))
            new_counts = new_counts.withColumns(
                {key: F.col(key).cast("string") for key in keys}
            )
            existing_counts = self.counts.read().withColumnRenamed(TOTAL, "before")
            updates = join_null_safe(
                new_counts, existing_counts, keys, "left"
            ).withColumn(TOTAL, F.col(TOTAL) + F.coalesce("before", F.lit(0)))
            versions = merged_versions | dict.fromkeys(dates, self.counts.version() + 1)
            self.counts.upsert(updates, {"versions": versions})
        return dates

    def changes(self, date: str | None) -> DataFrame:
        """Return every group as of the merge of ``date``, with its previous count and ``action``."""
        version = self.counts.note().get("versions", {}).get(date, 0)
        previous_counts = self.counts.read(max(version - 1, 0)).withColumnRenamed(
            TOTAL, "total_before"
        )
        joined = join_null_safe(
            self.counts.read(version), previous_counts, self.summary.keys, "left"
        )
        joined = joined.fillna(0, "total_before")
        added = F.col(TOTAL) - F.col("total_before")
        action = (
            F.when(F.col("total_before") == 0, "inserted")
            .when(added == 0, "unchanged")
            .otherwise("updated")
        )
        return joined.select(
            *self.summary.keys,
            "total_before",
            added.alias("added"),
            TOTAL,
            action.alias("action"),
        )

    def touched_partitions(self, date: str | None) -> DataFrame:
        """Return the output partitions affected by ``date``, in a ``partition`` column."""
        partition = datasets.to_partition_value(self.summary.partition_column).alias(
            "partition"
        )
        return self.changes(date).filter("added > 0").select(partition).distinct()

    def publish(self, output_path: str) -> None:
        """Write the full summary as a partitioned dataset."""
        Dataset(self.spark, output_path).write(self.counts.read(), self.summary.keys)

    def refresh(self, output_path: str, date: str | None) -> None:
        """Overwrite only the partitions affected by ``date``. This is idempotent."""
        partition = datasets.to_partition_value(self.summary.partition_column)
        groups = self.counts.read().withColumn("partition", partition)
        affected_groups = join_null_safe(
            groups, self.touched_partitions(date), ["partition"], "semi"
        )
        Dataset(self.spark, output_path).replace_partitions(
            affected_groups.drop("partition"), self.summary.keys
        )

    def catch_up(self, df: DataFrame, output_path: str) -> list[str]:
        """Merge new dates, overwrite the affected partitions and return the merged dates.

        If a previous run failed between the two steps, its refresh is completed first.
        """
        self._refresh_latest(output_path)
        dates = self.merge(df)
        self._refresh_latest(output_path)
        return dates

    def _refresh_latest(self, output_path: str) -> None:
        versions = self.counts.note().get("versions", {})
        marker_path = f"{self.path}/published/{self.counts.version()}"
        if versions and not files.exists(self.spark, marker_path):
            self.refresh(output_path, max(versions, key=versions.get))
            files.create_text(self.spark, marker_path)


def _get_latest_date(laureates: DataFrame) -> str | None:
    return laureates.agg(F.max(DATE_COLUMN)).first()[0]


def merge_new_day_into_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest date of ``laureates`` into the country summary and return the changes."""
    laureates = read_table(spark, data_dir, "laureates")
    latest_date = _get_latest_date(laureates)
    incremental = IncrementalSummary(
        spark, COUNTRY, scratch.new_scratch_path(spark, "counts")
    )
    incremental.merge(laureates.filter(F.col(DATE_COLUMN) < latest_date))
    incremental.merge(laureates.filter(F.col(DATE_COLUMN) == latest_date))
    return incremental.changes(latest_date)


def refresh_touched_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest date and return the gender summary's partitions, flagging those rewritten."""
    laureates = read_table(spark, data_dir, "laureates")
    latest_date = _get_latest_date(laureates)
    incremental = IncrementalSummary(
        spark, GENDER, scratch.new_scratch_path(spark, "counts")
    )
    output_path = scratch.new_scratch_path(spark, GENDER.table)
    incremental.merge(laureates.filter(F.col(DATE_COLUMN) < latest_date))
    incremental.publish(output_path)
    incremental.merge(laureates.filter(F.col(DATE_COLUMN) == latest_date))
    incremental.refresh(output_path, latest_date)

    published = datasets.read_dataset(
        spark, output_path, incremental.counts.schema, "year"
    )
    yearly_counts = published.groupBy(F.nullif("year", F.lit("")).alias("year")).agg(
        F.count("*").alias("row_count"), F.sum(TOTAL).alias(TOTAL)
    )
    rewritten_partitions = incremental.touched_partitions(latest_date).withColumn(
        "rewritten", F.lit(True)
    )
    flagged = join_null_safe(
        yearly_counts.withColumn("partition", datasets.to_partition_value("year")),
        rewritten_partitions,
        ["partition"],
        "left",
    )
    return flagged.fillna(False, "rewritten").select(
        "year", "rewritten", "row_count", TOTAL
    )
