"""Erase people's records from a lake's raw zone, error zone, archive, raw table and summaries.

Only files that contain a matching record are rewritten. The library never deletes files, so the
originals are moved out of the zones to a caller-supplied directory and retained there. Erasure does
not cover the message folder, consumer batches, previously retired files or output that failed tasks
left in a zone's hidden directories.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlake.functions import transport
from awardlake.functions.text import is_non_empty
from awardlake.operators.records import (
    with_pushdown_barrier,
    field,
    with_error_type,
    with_record,
)
from awardlake.plans import compaction
from awardlake.plans.lake import Lake, refresh_summaries
from awardlake.sources import catalog, datasets, files, manifests, scratch, zones
from awardlake.sources.tables import create_empty_df, read_table
from awardlake.sources.zones import DATE_COLUMN

PERSON_KEY = "Laureate ID"

_ERROR_TYPE = "error_type"
_CONTENT_COLUMNS = "payload", "data"
_ERROR_BYTES_PER_TASK = 32 << 20


def _read_raw_rows(
    spark: SparkSession, path: str, parts: Sequence[str] | None = None
) -> DataFrame:
    return zones.read_lines(spark, path, parts).withColumnsRenamed(
        {DATE_COLUMN: "folder", "line": "text"}
    )


def _write_raw_rows(rows: DataFrame, path: str) -> None:
    lines = rows.withColumnsRenamed({"folder": DATE_COLUMN, "text": "line"})
    numbered = lines.withColumn("line_number", F.monotonically_increasing_id())
    compaction.compact(scratch.materialize(numbered, "kept-lines"), path)


def _read_error_rows(
    spark: SparkSession, path: str, parts: Sequence[str] | None = None
) -> DataFrame:
    """Read each error record as a ``row`` struct, with ``text`` taken from ``payload`` or base64 ``data``."""
    paths = (
        [path]
        if parts is None
        else [f"{path}/{files.escape_glob(part)}" for part in parts]
    )
    if (
        not files.exists(spark, path)
        or _ERROR_TYPE not in spark.read.format("binaryFile").load(path).columns
    ):
        return create_empty_df(
            spark, StructType.fromDDL("file_name STRING, folder STRING, text STRING")
        )
    merged_schema = (
        spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(*paths)
        .schema
    )
    rows = (
        spark.read.schema(merged_schema.add(_ERROR_TYPE, "string"))
        .option("basePath", path)
        .parquet(*paths)
    )

    with_location = rows.select(
        F.struct(*rows.columns).alias("row"),
        zones.relative_file_path().alias("file_name"),
        datasets.original_partition_value(rows, _ERROR_TYPE).alias("folder"),
        *[
            (F.col(name) if name in rows.columns else F.lit(None))
            .cast("string")
            .alias(name)
            for name in _CONTENT_COLUMNS
        ],
    )
    # Repartition for skew: most failures share one type, whose file may be a single row group read by one task.
    num_partitions = max(
        files.total_bytes(spark, path) // _ERROR_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    stripped = with_pushdown_barrier(
        with_location.repartition(num_partitions),
        "base64",
        transport.strip_line_breaks("data"),
    )
    decoded = with_pushdown_barrier(stripped, "decoded", transport.decoded("base64"))
    text_expr = f"coalesce(payload, IF({transport.decoding_error('base64', 'decoded')} IS NULL, decoded, NULL))"
    return with_pushdown_barrier(decoded, "text", text_expr).select(
        "row", "file_name", "folder", "text"
    )


def _write_error_rows(rows: DataFrame, path: str) -> None:
    rows.select("row.*").hint("rebalance", _ERROR_TYPE).write.partitionBy(
        _ERROR_TYPE
    ).parquet(path)


def _with_person_id(rows: DataFrame, key: str) -> DataFrame:
    return with_pushdown_barrier(
        with_record(rows, "text"), "person", field("text", key)
    ).select(*rows.columns, "person")


def _digest() -> Column:
    """Hash ``text``. Erasure depends only on the text, so the hash can match rows without reparsing."""
    return F.unhex(F.sha2("text", 256))


def _erase_from_zone(
    path: str,
    read: Callable[..., DataFrame],
    write: Callable,
    person_ids: DataFrame,
    key: str,
    retired_path: str,
) -> DataFrame:
    spark = person_ids.sparkSession
    manifests.positions(spark, path)
    rows = _with_person_id(read(spark, path).select("folder", "file_name", "text"), key)
    matches = rows.join(person_ids, "person", "semi").groupBy(
        "folder", "file_name", "person", _digest().alias("digest")
    )
    matches = scratch.materialize(matches.count(), "erased")
    if affected_files := [
        row.file_name for row in matches.select("file_name").distinct().collect()
    ]:
        digests = scratch.materialize_lookup_table(
            matches.select("digest").distinct(), "erased-digests"
        )
        retained_rows = read(spark, path, affected_files).join(
            digests, _digest() == F.col("digest"), "anti"
        )
        write(retained_rows, staging_path := manifests.new_staging_path(path))
        manifests.Manifest(spark, path, "erasure").take(
            staging_path, affected_files, retired_path
        )
    return matches.groupBy("folder").agg(
        F.sum("count").alias("erased_rows"),
        F.count_distinct("person").alias("erased_people"),
    )


def erase_people(
    lake: Lake,
    database: str,
    ids: DataFrame,
    quarantine_path: str,
    key: str = PERSON_KEY,
) -> DataFrame:
    """Remove every record whose ``key``, as a string, is in ``ids``, a single-column DataFrame of any size.

    Returns ``erased_rows`` and ``erased_people`` for each affected ``zone`` and ``folder``. The operation
    is idempotent: rerunning completes an interrupted run and otherwise changes nothing.
    """
    spark = ids.sparkSession
    retired_path = f"{quarantine_path}/{uuid.uuid4().hex}"
    person_ids = (
        ids.toDF("person").select(F.col("person").cast("string")).dropna().distinct()
    )
    person_ids = scratch.materialize_lookup_table(person_ids, "people")
    stores = {
        "raw": (lake.raw, _read_raw_rows, _write_raw_rows),
        "errors": (lake.errors, _read_error_rows, _write_error_rows),
    }
    if files.exists(spark, lake.archive):
        stores["archive"] = lake.archive, _read_raw_rows, _write_raw_rows
    erased_counts = {
        zone: _erase_from_zone(*store, person_ids, key, f"{retired_path}/{zone}")
        for zone, store in stores.items()
    }
    refresh_summaries(spark, lake, database)
    lake.crawler(spark, database).retire_copies(f"{retired_path}/conformed")
    return _union_zones(**erased_counts)


def _union_zones(**rows: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.select(F.lit(zone).alias("zone"), "*") for zone, df in rows.items()],
    )


def count_stored_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count ``kept_rows``, and the ``unreadable_rows`` among them, per ``zone`` and ``folder``."""
    raw = _read_raw_rows(spark, lake.raw)
    errors = _read_error_rows(spark, lake.errors)
    rows = _union_zones(
        raw=raw.select("folder", "text"), errors=errors.select("folder", "text")
    )
    validated = with_error_type(
        rows, "text", f"IF(is_valid_utf8(text), NULL, '{transport.BAD_UTF8}')"
    )
    return validated.groupBy("zone", "folder").agg(
        F.count("*").alias("kept_rows"), F.count(_ERROR_TYPE).alias("unreadable_rows")
    )


def erase_people_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase unnamed laureates from the raw and error zones and return the erased and retained counts."""
    lake = Lake(scratch.new_scratch_path(spark, "lake"))
    database = catalog.create_scratch_database(spark)
    compaction.compact(read_table(spark, data_dir, "raw_lines"), lake.raw)
    datasets.write_rows(
        read_table(spark, data_dir, "failed_records"), lake.errors, _ERROR_TYPE
    )
    refresh_summaries(spark, lake, database)

    has_name = is_non_empty("full_name") & (F.col("full_name") != "Anonymous")
    ids = (
        read_table(spark, data_dir, "laureates")
        .filter(~has_name.eqNullSafe(True))
        .select("laureate_id")
    )
    erased_counts = erase_people(lake, database, ids, f"{lake.root}/set-aside")
    counts = erased_counts.unionByName(
        count_stored_rows(spark, lake), allowMissingColumns=True
    ).fillna(0)
    return counts.groupBy("zone", "folder").agg(
        *[F.sum(name).alias(name) for name in counts.columns[2:]]
    )
