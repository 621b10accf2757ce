"""Readers and writers for the raw zone (JSON lines partitioned by processing date) and the error zone.

Both are plain directories shared by all loaders; see ``manifests`` for how files are committed to them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlake.sources import files, manifests, settings
from awardlake.sources.tables import create_empty_df

DATE_COLUMN = "processing_date"
LINES_SCHEMA = f"line STRING, {DATE_COLUMN} STRING"

# Spark's text reader strips one BOM from the start of a file.
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_BLOCK_LINES_SCHEMA = (
    f"file_name STRING, block BIGINT, {DATE_COLUMN} STRING, line STRING"
)


def starts_with_bom() -> Column:
    return F.col("line").startswith(BYTE_ORDER_MARK)


def date_folder(date: str) -> str:
    return f"{DATE_COLUMN}={date}"


def date_of(name: str) -> str | None:
    """Return the partition date of a path relative to the raw zone, or None if it has none."""
    column, _, date = name.partition("/")[0].partition("=")
    return date if column == DATE_COLUMN else None


def dates(spark: SparkSession, path: str) -> list[str]:
    """List the partition dates in order."""
    return list(filter(None, map(date_of, files.list_child_names(spark, path))))


def get_partition_change_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Return ``files.get_modification_times`` by partition date, from one listing that skips the data files."""
    return {
        date_of(name): mtime
        for name, mtime in files.get_modification_times(spark, path).items()
        if date_of(name)
    }


def files_of(spark: SparkSession, path: str, of_dates: Sequence[str]) -> list[str]:
    folders = map(date_folder, of_dates)
    return [
        f"{folder}/{name}"
        for folder in folders
        for name in files.list_child_names(spark, f"{path}/{folder}")
    ]


def percent_decode(text: Column) -> Column:
    """Decode the percent escapes in a path or partition value."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def relative_file_path() -> Column:
    """Return the parent directory and name of each row's source file."""
    return percent_decode(F.substring_index("_metadata.file_path", "/", -2))


def is_streaming_sink(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a file sink metadata log. If so, Spark reads only the files in that log."""
    return files.exists(spark, f"{path}/_spark_metadata")


def require_non_streaming_path(spark: SparkSession, path: str) -> None:
    if is_streaming_sink(spark, path):
        raise ValueError(
            f"{path} is written by a stream, so readers would skip these rows"
        )


def claim_sink_path(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Reserve ``path`` for the streaming query that uses ``checkpoint``.

    Any other query would find its batch IDs already in the sink's metadata log and silently write nothing.
    """
    if not is_streaming_sink(spark, path):
        if files.list_child_names(spark, path):
            raise ValueError(
                f"{path} already holds files, which a stream's log would hide"
            )
    elif files.list_child_names(spark, f"{path}/_spark_metadata") and not files.exists(
        spark, f"{checkpoint}/offsets"
    ):
        raise ValueError(f"{path} is written by the stream of another checkpoint")
    owner = files.qualify_path(spark, checkpoint)
    if (
        current_owner := files.get_or_create_text(spark, f"{path}/_checkpoint", owner)
    ) != owner:
        raise ValueError(
            f"{path} is written by the stream with the checkpoint {current_owner}"
        )


def stage_lines(
    lines: DataFrame, path: str, folders: Sequence[str] = (DATE_COLUMN,)
) -> str:
    """Write ``line``, partitioned by the ``folders`` columns, to a new staging directory and return its path.

    Rebalancing produces few files per partition and splits a skewed partition across tasks. Lines
    that start with a BOM are sorted to the end of their file so that readers do not strip it.
    """
    require_non_streaming_path(lines.sparkSession, path)
    staging_path = manifests.new_staging_path(path)
    balanced_df = lines.select("line", *folders).hint("rebalance", *folders)
    balanced_df.sortWithinPartitions(*folders, starts_with_bom()).write.partitionBy(
        *folders
    ).text(staging_path)
    return staging_path


def append_lines(lines: DataFrame, path: str) -> None:
    """Append each ``line`` to its ``processing_date`` partition."""
    manifests.Manifest(lines.sparkSession, path, "bulk-load").take(
        stage_lines(lines, path)
    )


def _read_blocks(
    spark: SparkSession, path: str, parts: Sequence[str] | None
) -> DataFrame:
    paths = (
        [path]
        if parts is None
        else [f"{path}/{files.escape_glob(part)}" for part in parts]
    )
    with settings.local_listing_conf(spark, path):
        text = spark.read.option("basePath", path).text(paths) if paths else None
    # With no files, partition discovery cannot infer the date column.
    if not paths or DATE_COLUMN not in text.columns:
        return create_empty_df(spark, StructType.fromDDL(_BLOCK_LINES_SCHEMA))
    return text.select(
        relative_file_path().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col(DATE_COLUMN).cast("string"),
        F.col("value").alias("line"),
    )


def read_lines(
    spark: SparkSession, path: str, parts: Sequence[str] | None = None
) -> DataFrame:
    """Read each ``line`` and its ``processing_date`` from a raw zone, or from selected paths in it.

    ``parts`` and the ``file_name`` column are relative to the zone.
    """
    return _read_blocks(spark, path, parts).drop("block")


def read_lines_with_blocks(
    spark: SparkSession, path: str, parts: Sequence[str] | None = None
) -> DataFrame:
    """Like ``read_lines``, but add the file ``block`` and a unique, non-consecutive ``line_number``.

    A large file is read by one task per block, and line numbers increase within each block.
    """
    return _read_blocks(spark, path, parts).withColumn(
        "line_number", F.monotonically_increasing_id()
    )


def read_errors(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an error zone, which stores the original rows as Parquet partitioned by ``error_type``."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )
