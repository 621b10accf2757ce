"""Snappy Parquet datasets partitioned by one column, with lossless round trips of partition values.

Not every value is a valid directory name. Empty strings share the null partition, and values that the
file system would reject are replaced by their hash. The originals are stored in a column named
``<partition column>_verbatim``, which ``restore_partition_values`` uses to recover them.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from awardlake.functions.quoting import identifier
from awardlake.sources import files, settings

DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_MAX_FOLDER_NAME_BYTES = 255
# Characters that Spark percent-encodes in partition directory names, taking three bytes each.
_ESCAPED_CHARS_PATTERN = r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]"
_DIGEST_PREFIX = "sha256-"


def _verbatim(column: str) -> str:
    return f"{column}_verbatim"


def to_partition_value(column: str) -> Column:
    """Return the encoded partition value for ``column``, or null for the default partition."""
    text = F.col(column).cast("string")
    max_bytes = _MAX_FOLDER_NAME_BYTES - len(f"{column}=")
    size = F.octet_length(text)
    fits = (size * 3 <= max_bytes) | (
        size + 2 * F.regexp_count(text, F.lit(_ESCAPED_CHARS_PATTERN)) <= max_bytes
    )
    is_safe = (
        fits
        & (text != DEFAULT_PARTITION_NAME)
        & ~text.contains("\x00")
        & ~text.startswith(_DIGEST_PREFIX)
    )
    return F.when(~is_safe, F.concat(F.lit(_DIGEST_PREFIX), F.sha2(text, 256))).when(
        text != "", text
    )


def _encode_partition_column(df: DataFrame, column: str) -> DataFrame:
    encoded = to_partition_value(column)
    original = F.col(column).cast("string")
    return df.withColumns(
        {
            _verbatim(column): F.when(~encoded.eqNullSafe(original), original),
            column: encoded,
        }
    )


def _partitioned_writer(df: DataFrame, column: str):
    return df.write.partitionBy(column).option("compression", "snappy")


def write_rows(df: DataFrame, path: str, column: str) -> None:
    """Write a new dataset of any size, rebalancing skewed partitions across tasks."""
    _partitioned_writer(
        _encode_partition_column(df, column).hint("rebalance", column), column
    ).parquet(path)


def write_aggregates(aggregates: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Write aggregates to a new directory, one sorted file per value of ``keys[0]``, and return the row count."""
    column, observation = keys[0], Observation()
    sorted_df = (
        _encode_partition_column(aggregates, column)
        .repartition(aggregates.sparkSession.sparkContext.defaultParallelism, column)
        .observe(observation, F.count("*").alias("rows"))
        .sortWithinPartitions(column, _verbatim(column), *keys[1:])
    )
    _partitioned_writer(sorted_df, column).parquet(path)
    return observation.get["rows"]


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer the partition columns from the directory names under ``path``, outermost first."""
    for name in files.list_child_names(spark, path):
        column, is_partition, _ = name.partition("=")
        if is_partition:
            return [unquote(column), *partition_columns(spark, f"{path}/{name}")]
    return []


def original_partition_value(stored_df: DataFrame, column: str) -> Column:
    """Return a partition column's value from before it was encoded as a directory name."""
    if _verbatim(column) not in stored_df.columns:
        return F.col(column)
    return F.coalesce(
        F.col(_verbatim(column)).cast(stored_df.schema[column].dataType), column
    )


def restore_partition_values(stored_df: DataFrame, column: str) -> DataFrame:
    """Restore the original partition values in rows read by path or through the catalog."""
    return stored_df.withColumn(
        column, original_partition_value(stored_df, column)
    ).drop(_verbatim(column))


def restore_partition_values_sql(
    table: str, column_names: Sequence[str], column: str
) -> str | None:
    """Build the SQL equivalent of ``restore_partition_values``, or return None if there is no verbatim column."""
    if _verbatim(column) not in column_names:
        return None
    restored_expr = f"coalesce({identifier(_verbatim(column))}, {identifier(column)}) AS {identifier(column)}"
    other_columns = [
        identifier(name)
        for name in column_names
        if name not in (column, _verbatim(column))
    ]
    return f"SELECT {', '.join([restored_expr, *other_columns])} FROM {table}"


def stored_schema(schema: StructType, column: str) -> StructType:
    return StructType([*schema, StructField(_verbatim(column), StringType())])


def read_dataset(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> DataFrame:
    """Read a dataset with an explicit ``schema``. Type inference would parse ``+1920`` as a number."""
    with settings.local_listing_conf(spark, path):
        stored_df = spark.read.schema(stored_schema(schema, column)).parquet(path)
    return restore_partition_values(stored_df, column).select(*schema.names)
