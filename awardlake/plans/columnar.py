"""Write Parquet copies of the lake's data so that queries do not have to parse JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.quoting import identifier
from awardlake.functions.times import date_range_aggregates
from awardlake.operators import discovery, typed
from awardlake.operators.groups import with_prefix_sums
from awardlake.operators.records import (
    KNOWN_KEYS,
    column_names,
    with_normalized_fields,
    with_record,
)
from awardlake.sources import catalog, datasets, scratch, settings, zones
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN

LINEAGE_COLUMNS = ["file_name", "line_number", DATE_COLUMN]


def _write_by_date(df: DataFrame, path: str, database: str, table: str) -> DataFrame:
    spark = df.sparkSession
    df.hint("rebalance", DATE_COLUMN).write.partitionBy(DATE_COLUMN).parquet(
        path, compression="snappy"
    )
    qualified_name = catalog.register_table(
        spark, database, table, path, "parquet", df.schema, [DATE_COLUMN]
    )
    return spark.table(qualified_name).select(*map(identifier, df.columns))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a raw directory with their lineage columns, regardless of file size."""
    lines_df = zones.read_lines_with_blocks(spark, path)
    numbered_df = with_prefix_sums(
        lines_df, ["file_name"], ["block", "line_number"], {"before": F.lit(1)}
    )
    return numbered_df.select(
        "file_name",
        (F.col("before") + 1).cast("int").alias("line_number"),
        DATE_COLUMN,
        "line",
    )


def convert_known_fields(
    lines_df: DataFrame, path: str, rejects_path: str, database: str, table: str
) -> DataFrame:
    """Write each record's known fields, under normalised names, to a registered Parquet table.

    Invalid lines are written to ``rejects_path`` with their lineage columns and ``error_type``.
    """
    parsed_df = with_normalized_fields(with_record(lines_df, "line"), "line")
    is_rejected = F.col("error_type").isNotNull()
    # Materialize a narrow projection for both outputs, so the JSON is read and parsed only once.
    projected_df = parsed_df.select(
        *LINEAGE_COLUMNS,
        *KNOWN_KEYS,
        "error_type",
        F.when(is_rejected, F.col("line")).alias("line"),
    )
    projected_df = scratch.materialize(projected_df, "parsed-lines")

    rejected_df = projected_df.filter(is_rejected).select(
        *LINEAGE_COLUMNS, "line", "error_type"
    )
    rejected_df.hint("rebalance", "error_type").write.partitionBy("error_type").parquet(
        rejects_path
    )
    return _write_by_date(
        projected_df.filter(~is_rejected).select(*LINEAGE_COLUMNS, *KNOWN_KEYS),
        path,
        database,
        table,
    )


def convert_all_fields(
    lines_df: DataFrame,
    path: str,
    database: str,
    table: str,
    schema_limits: discovery.SchemaLimits = discovery.SchemaLimits(),
) -> DataFrame:
    """Write a registered Parquet table with a typed, possibly nested, column for every key in any record.

    The schema is inferred from all records rather than a sample, so no value is lost to a type mismatch.
    """
    path_types_df = discovery.infer_path_types(
        discovery.profile_paths(lines_df, integers=True)
    )
    schema = discovery.build_record_schema(path_types_df, schema_limits)
    typed_df = typed.parse_typed_records(
        lines_df,
        schema,
        column_names(list(schema), ["", *LINEAGE_COLUMNS]),
        LINEAGE_COLUMNS,
    )
    with settings.preferring(lines_df.sparkSession, settings.WIDE_ROW_CONF):
        return _write_by_date(typed_df, path, database, table)


def export_by_country(laureates_df: DataFrame, path: str) -> DataFrame:
    """Write every row into the folder of its birth country, and read the rows back."""
    datasets.write_rows(laureates_df, path, "birth_country")
    return datasets.read_dataset(
        laureates_df.sparkSession, path, laureates_df.schema, "birth_country"
    )


def raw_zone_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the known fields of ``raw_lines`` to a registered Parquet table with lineage columns."""
    root = scratch.new_scratch_path(spark, "columnar")
    database = catalog.create_scratch_database(spark)
    lines_df = read_table(spark, data_dir, "raw_lines")
    return convert_known_fields(
        lines_df, f"{root}/laureates", f"{root}/rejects", database, "laureates"
    )


def raw_zone_all_fields_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every field of ``raw_lines``, known or not, to a registered table of typed columns."""
    path = scratch.new_scratch_path(spark, "columnar")
    database = catalog.create_scratch_database(spark)
    return convert_all_fields(
        read_table(spark, data_dir, "raw_lines"), path, database, "laureates"
    )


def export_laureates_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``laureates`` by birth country and return statistics for each partition."""
    laureates_df = read_table(spark, data_dir, "laureates")
    exported_df = export_by_country(
        laureates_df, scratch.new_scratch_path(spark, "export")
    )
    return exported_df.groupBy(
        F.nullif("birth_country", F.lit("")).alias("birth_country")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("full_name").alias("distinct_names"),
        F.coalesce(F.sum(F.length("motivation")), F.lit(0)).alias("motivation_chars"),
        *date_range_aggregates(DATE_COLUMN),
    )
