"""Summary jobs that aggregate a table's records and write the counts as partitioned Parquet."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlake.functions.quoting import identifier
from awardlake.functions.text import is_non_empty
from awardlake.functions.years import decade
from awardlake.operators import summaries
from awardlake.operators.groups import join_null_safe
from awardlake.operators.records import (
    normalize_columns,
    filter_valid_records,
    with_normalized_fields,
)
from awardlake.operators.summaries import (
    COUNTRY,
    DECADE,
    GENDER,
    SUMMARIES,
    TOTAL,
    Summary,
)
from awardlake.sources import catalog, datasets, scratch, zones
from awardlake.sources.reruns import APPEND, OVERWRITE, Dataset
from awardlake.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)


class SummaryJobError(RuntimeError):
    """Raised when a summary job fails. Subsequent jobs are not started."""

    def __init__(self, table: str):
        super().__init__(f"The job for {table} failed; later jobs were not started")
        self.table = table


@dataclass(frozen=True)
class WrittenSummary:
    summary: Summary
    path: str
    schema: StructType
    row_count: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return datasets.read_dataset(
            spark, self.path, self.schema, self.summary.partition_column
        )

    def register(self, spark: SparkSession, database: str) -> str:
        """Register the summary as a catalog table that later runs keep in sync, and return its name."""
        partition_column = self.summary.partition_column
        schema = datasets.stored_schema(self.schema, partition_column)
        return Dataset(spark, self.path).register(
            database, self.summary.table, schema, [partition_column]
        )


def write_summary(
    summary: Summary,
    summary_df: DataFrame,
    output_path: str,
    mode: str = OVERWRITE,
    run_id: str | None = None,
) -> WrittenSummary:
    """Write a summary, overwriting or appending to earlier output according to ``mode``."""
    row_count = Dataset(summary_df.sparkSession, output_path).write(
        summary_df, summary.keys, mode, run_id
    )
    log.info("Wrote %d rows of %s to %s", row_count, summary.table, output_path)
    return WrittenSummary(summary, output_path, summary_df.schema, row_count)


def read_records(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table with normalised column names.

    For a crawled table, the known fields are parsed as strings from the raw JSON lines, because the
    table's columns cannot preserve number formatting or key names that differ only by case.
    """
    if (
        zone_path := catalog.get_crawled_zone_path(
            spark, qualified_name := identifier(database, table)
        )
    ) is None:
        return normalize_columns(spark.table(qualified_name))
    return with_normalized_fields(
        filter_valid_records(
            zones.read_lines(spark, zone_path).drop("file_name"), "line"
        ),
        "line",
    )


def summarize_table(
    spark: SparkSession,
    summary: Summary,
    database: str,
    table: str,
    output_path: str,
    mode: str = OVERWRITE,
) -> WrittenSummary:
    """Run one summary job on a catalog table, normalising its column names first."""
    return write_summary(
        summary, summary.count(read_records(spark, database, table)), output_path, mode
    )


def write_summaries(
    base_counts: DataFrame,
    output_root: str,
    jobs: Sequence[Summary] = SUMMARIES,
    mode: str = OVERWRITE,
) -> list[WrittenSummary]:
    """Roll up ``base_counts`` into one dataset per job under ``output_root``.

    Jobs run in order and stop at the first failure. Every dataset is marked incomplete at the start
    of the run and stays that way until its own job finishes.
    """
    run_ids = [
        Dataset(base_counts.sparkSession, f"{output_root}/{summary.table}").begin_run()
        for summary in jobs
    ]
    outputs = []
    for summary, run_id in zip(jobs, run_ids):
        try:
            summary_df = summary.count(base_counts, weight=TOTAL)
            outputs.append(
                write_summary(
                    summary, summary_df, f"{output_root}/{summary.table}", mode, run_id
                )
            )
        except Exception as error:
            raise SummaryJobError(summary.table) from error
    return outputs


def materialize_base_counts(df: DataFrame) -> DataFrame:
    """Materialize the base counts in one scan, so all three summaries see the same snapshot of ``df``."""
    return scratch.materialize(summaries.compute_base_counts(df), "counts")


def summarize_raw_lines(lines: DataFrame, output_root: str) -> list[WrittenSummary]:
    """Write all three summaries directly from JSON lines, without running the crawler."""
    records = with_normalized_fields(
        filter_valid_records(lines, "line"), "line", summaries.FIELDS
    )
    return write_summaries(materialize_base_counts(records), output_root)


def reconcile(
    laureates: DataFrame,
    gender_df: DataFrame,
    decade_df: DataFrame,
    country_df: DataFrame,
) -> DataFrame:
    """Compare the input row count with each summary's total, per category."""
    is_country_missing = ~F.coalesce(is_non_empty("birth_country"), F.lit(False))
    count_dfs = [
        laureates.groupBy("category").agg(
            F.count("*").alias("input_rows"),
            F.count_if(is_country_missing).alias("no_country"),
        ),
        gender_df.select("category", F.col(TOTAL).alias("gender_total")),
        country_df.select("category", F.col(TOTAL).alias("country_total")),
        decade_df.select(
            "category",
            F.col(TOTAL).alias("decade_total"),
            F.when(F.isnull("decade"), F.col(TOTAL)).alias("no_decade"),
        ),
    ]
    combined_df = count_dfs[0]
    for count_df in count_dfs[1:]:
        combined_df = combined_df.unionByName(count_df, allowMissingColumns=True)
    measures = [
        "input_rows",
        "gender_total",
        "decade_total",
        "country_total",
        "no_decade",
        "no_country",
    ]
    totals = combined_df.groupBy("category").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    )
    balanced_expr = (
        "gender_total = input_rows AND decade_total = input_rows "
        "AND country_total + no_country = input_rows"
    )
    return totals.withColumn("balanced", F.expr(balanced_expr))


def partition_totals(
    spark: SparkSession, table_name: str, summary: Summary
) -> DataFrame:
    """Return the original ``partition_value``, row count and record total of each catalog partition."""
    df = spark.table(table_name)
    partition_column = summary.partition_column
    totals = df.groupBy(F.col(partition_column).alias("folder")).agg(
        F.nullif(
            F.max(datasets.original_partition_value(df, partition_column)), F.lit("")
        ).alias("original"),
        F.count("*").alias("row_count"),
        F.sum(TOTAL).alias(TOTAL),
    )
    partitions = join_null_safe(
        catalog.partition_values(spark, table_name).toDF("folder"),
        totals,
        ["folder"],
        "left",
    )
    return partitions.select(
        F.coalesce("original", "folder").alias("partition_value"), "row_count", TOTAL
    )


def _summarize_laureates(
    spark: SparkSession, data_dir: str, summary: Summary
) -> DataFrame:
    database = catalog.create_scratch_database(spark)
    input_path = table_path(data_dir, "laureates")
    schema = StructType.fromDDL(SCHEMAS["laureates"])
    partition_by = datasets.partition_columns(spark, input_path)
    catalog.register_table(
        spark, database, "laureates", input_path, "parquet", schema, partition_by
    )
    output_path = scratch.new_scratch_path(spark, summary.table)
    output = summarize_table(spark, summary, database, "laureates", output_path)
    return output.read(spark).orderBy(*summary.keys)


def laureates_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return record counts per year, category and sex, partitioned by year."""
    return _summarize_laureates(spark, data_dir, GENDER)


def laureates_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return record counts per decade and category, partitioned by decade."""
    return _summarize_laureates(spark, data_dir, DECADE)


def laureates_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per birth country and category, as published in one folder per country."""
    return _summarize_laureates(spark, data_dir, COUNTRY)


def sorted_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all three summaries, each with its position in the output sort order."""
    base_counts = materialize_base_counts(read_table(spark, data_dir, "laureates"))
    summary_dfs = {
        summary: summary.count(base_counts, weight=TOTAL) for summary in SUMMARIES
    }
    return summaries.with_position(summaries.union_summaries(summary_dfs))


def summaries_from_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three summaries from ``raw_lines``, normalising key names across producers."""
    lines = read_table(spark, data_dir, "raw_lines")
    outputs = summarize_raw_lines(lines, scratch.new_scratch_path(spark, "processed"))
    return summaries.union_summaries(
        {output.summary: output.read(spark) for output in outputs}
    )


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summaries and report whether they account for every row of ``laureates``."""
    laureates = read_table(spark, data_dir, "laureates")
    outputs = write_summaries(
        materialize_base_counts(laureates), scratch.new_scratch_path(spark, "processed")
    )
    return reconcile(laureates, *[output.read(spark) for output in outputs])


def rerun_summaries_after_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the summaries in each save mode, excluding rows without a numeric year, and list the catalog partitions."""
    base_counts = materialize_base_counts(read_table(spark, data_dir, "laureates"))
    partition_dfs = []
    for mode in (OVERWRITE, APPEND):
        output_root = scratch.new_scratch_path(spark, "processed")
        database = catalog.create_scratch_database(spark)
        for output in write_summaries(base_counts, output_root):
            output.register(spark, database)
        for output in write_summaries(
            base_counts.filter(decade("year").isNotNull()), output_root, mode=mode
        ):
            partitions = partition_totals(
                spark, identifier(database, output.summary.table), output.summary
            )
            labels = F.lit(mode).alias("save_mode"), F.lit(output.summary.table).alias(
                "table_name"
            )
            partition_dfs.append(partitions.select(*labels, "*"))
    return reduce(DataFrame.union, partition_dfs)
