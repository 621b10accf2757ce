"""Readers for the producer's input: UTF-8 files that hold either one JSON array or JSON Lines.

An array file is normally read whole by a single task. Array files can be stored individually in a drop
folder, or packed as Parquet rows to avoid listing millions of small objects. JSON Lines files are split
across tasks, as are large arrays that are read in chunks.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.json_text import BAD_JSON
from awardlake.functions.times import as_utc
from awardlake.sources import files, zones
from awardlake.sources.tables import SCHEMAS, create_file_stream_reader

log = logging.getLogger(__name__)

ARRAYS, PACKED, LINES = LAYOUTS = "arrays", "packed", "lines"

HIDDEN_NAME = "hidden_name"

# Filtering on this metadata column prunes files without opening them.
FILE_SIZE = "_metadata.file_size"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def _load(reader, path: str, layout: str) -> DataFrame:
    reader = reader.option("recursiveFileLookup", True)
    if layout == PACKED:
        return reader.schema(SCHEMAS["source_files"]).parquet(path)
    if layout == LINES:
        modified_at = as_utc("_metadata.file_modification_time").alias("modified_at")
        return reader.text(path).select(
            "_metadata.file_path", modified_at, F.col("value").alias("line")
        )
    if layout != ARRAYS:
        raise ValueError(f"The layout of the input is one of {LAYOUTS}, not {layout}")
    binary_files = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
    return binary_files.select(
        F.col("path").alias("file_path"),
        as_utc("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("content"),
    )


def read_source_files(
    spark: SparkSession, path: str, layout: str = ARRAYS
) -> DataFrame:
    """Read the files under ``path`` as ``file_path``, ``modified_at`` and either ``content`` or one row per ``line``."""
    return _load(spark.read, path, layout)


def _normalize_file_uri(uri_column: str) -> Column:
    """Normalize a file URI to the form returned by the ``binaryFile`` reader."""
    return zones.percent_decode(F.replace(uri_column, F.lit(":///"), F.lit(":/")))


def read_array_chunks(
    spark: SparkSession, path: str, threshold_bytes: int
) -> DataFrame:
    """Read unpacked files larger than ``threshold_bytes`` as chunks, split after every closing brace.

    A brace is also appended to the last ``text``. Each task reads one ``block`` of a file, within which
    ``place`` increases monotonically.
    """
    chunks = spark.read.text(path, lineSep="}", recursiveFileLookup=True).filter(
        F.col(FILE_SIZE) > threshold_bytes
    )
    return chunks.select(
        _normalize_file_uri("_metadata.file_path").alias("file_path"),
        as_utc("_metadata.file_modification_time").alias("modified_at"),
        FILE_SIZE,
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.concat("value", F.lit("}")).alias("text"),
    )


def stream_source_files(
    spark: SparkSession, path: str, layout: str = ARRAYS, **options
) -> DataFrame:
    """Stream the same rows as ``read_source_files``. ``options`` are passed to Spark's file source.

    The stream omits the files reported by ``find_skipped_files``. Any present at startup are logged instead.
    """
    for skipped_path, problem in (
        [] if layout == PACKED else find_skipped_files(spark, path, layout).collect()
    ):
        reason = "its name is hidden" if problem == HIDDEN_NAME else "it is empty"
        log.warning("%s is not published, as %s", skipped_path, reason)
    return _load(
        create_file_stream_reader(spark, **options),
        files.stream_source_path(spark, path),
        layout,
    )


def find_skipped_files(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Return the ``file_path`` and ``problem`` of unpacked input files that Spark's readers skip.

    These are hidden paths and empty array files, which Spark lists but returns no row for. The file
    listing stays in the JVM, and a distributed anti join finds the empty files.
    """
    hidden_paths = F.lit(list(files.iter_hidden_paths(spark, path))).cast(
        "array<string>"
    )
    hidden_df = spark.range(1).select(
        F.explode(hidden_paths).alias("file_path"), F.lit(HIDDEN_NAME).alias("problem")
    )
    if layout == LINES:
        return hidden_df
    loaded_df = _load(spark.read, path, ARRAYS)
    jvm = spark._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        loaded_df._jdf.inputFiles()
    )
    listed_jdf = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    listed_df = DataFrame(listed_jdf, spark).select(
        _normalize_file_uri("value").alias("file_path"), F.lit(BAD_JSON)
    )
    return hidden_df.union(
        listed_df.join(loaded_df.select("file_path"), "file_path", "anti")
    )
