"""Schemas and readers for the six Parquet tables that hold the lake's stages in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from awardlake.sources import files

BATCH_BYTES_PER_CORE = 512 << 20

SCHEMAS = {
    "source_files": "file_path STRING, modified_at TIMESTAMP_NTZ, content STRING",
    "stream_messages": (
        "sequence_number BIGINT, partition_key STRING, arrived_at TIMESTAMP_NTZ, payload STRING"
    ),
    "transform_requests": (
        "invocation_id STRING, invoked_at TIMESTAMP_NTZ, "
        "records ARRAY<STRUCT<record_id: STRING, arrived_at: TIMESTAMP_NTZ, data: STRING>>"
    ),
    "failed_records": (
        "record_id STRING, error_type STRING, attempts_made INT, arrived_at TIMESTAMP_NTZ, "
        "failed_at TIMESTAMP_NTZ, error_message STRING, data STRING"
    ),
    "raw_lines": "file_name STRING, line_number INT, processing_date STRING, line STRING",
    "laureates": (
        "laureate_id BIGINT, year STRING, category STRING, full_name STRING, sex STRING, "
        "birth_date STRING, birth_country STRING, prize_share STRING, motivation STRING, "
        "processing_date STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is either one Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame without starting Python workers, as ``createDataFrame`` would."""
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def create_file_stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    """Create a file stream reader that does not skip old files, since copies keep their modification time.

    Unless ``options`` set another limit, a backlog is split into micro-batches of a few full tasks
    per core, so a failure reprocesses only one batch.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return spark.readStream.options(**{"maxFileAge": "36500d", **options})


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options
) -> DataFrame:
    """Read a table as a file stream. ``options`` are passed to Spark's file source."""
    path = files.stream_source_path(spark, table_path(data_dir, name))
    return (
        create_file_stream_reader(spark, **options).schema(SCHEMAS[name]).parquet(path)
    )
