"""Delivery through a user-supplied transform whose responses decide which records go to which partition.

See ``operators.answers`` for the transform contract. The landing zone has one directory level per
partition key. A value that is not valid in a directory name is replaced by its digest and stored in
a small lookup table inside the zone, which ``read_routed_lines`` uses to restore it.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from awardlake.functions import transport
from awardlake.operators.answers import Transform, match_responses
from awardlake.sources import datasets, files, zones
from awardlake.sources.tables import create_empty_df
from awardlake.streaming import delivery
from awardlake.streaming.spool import Consumer

_PARTITION_DIGESTS_DIR = "_partition_values/digests"


def deliver_transformed(
    messages: DataFrame,
    transform: Transform,
    partition_keys: Sequence[str],
    target_zones: delivery.Zones,
    interval: str | None = None,
) -> None:
    """Deliver new rows from a stream of ``payload`` and ``arrived_at``, continuously if ``interval`` is set.

    Each row gets a unique record id that is stable across batch retries. Quarantined rows are
    appended unchanged to the directory for their ``error_type``.
    """
    if not partition_keys or not all(
        re.fullmatch(r"(?!line$)[a-z][a-z0-9_]*", key, re.I) for key in partition_keys
    ):
        raise ValueError(
            f"Partition keys must be plain names other than line, not {partition_keys}"
        )

    def route_batch(batch_df: DataFrame) -> dict[str, str]:
        records = batch_df.withColumn(
            "record_id",
            F.concat_ws("-", F.md5("_metadata.file_name"), "_metadata.row_index"),
        )
        input_df = records.select(
            "record_id",
            "arrived_at",
            F.expr(transport.encode_base64("payload")).alias("data"),
        )
        valid_df, quarantined_df = match_responses(
            records, transform(input_df), partition_keys
        )
        lines = valid_df.select(
            "line", *[F.col("partition_keys")[key].alias(key) for key in partition_keys]
        )
        return {
            target_zones.raw: _stage_lines(lines, partition_keys, target_zones.raw),
            target_zones.errors: delivery.stage_error_rows(
                quarantined_df, target_zones.errors
            ),
        }

    files.make_folders(messages.sparkSession, target_zones.raw, target_zones.errors)
    Consumer(messages, target_zones.checkpoint, "routed-delivery").run(
        route_batch, interval
    )


def _stage_lines(lines: DataFrame, keys: Sequence[str], path: str) -> str:
    staging_path = zones.stage_lines(
        lines.withColumns({key: datasets.to_partition_value(key) for key in keys}),
        path,
        keys,
    )
    digest_pairs = [
        F.struct(
            datasets.to_partition_value(key).alias("digest"), F.col(key).alias("value")
        )
        for key in keys
    ]
    lookup_df = lines.select(F.inline(F.array(*digest_pairs))).filter("digest <> value")
    if not lookup_df.isEmpty():
        lookup_df.distinct().write.parquet(f"{staging_path}/{_PARTITION_DIGESTS_DIR}")
    return staging_path


def read_routed_lines(
    spark: SparkSession, path: str, partition_keys: Sequence[str]
) -> DataFrame:
    """Read each ``line`` of a landing zone, with its partition values exactly as the transform returned them."""
    schema = StructType(
        [StructField(name, StringType()) for name in ["line", *partition_keys]]
    )
    if not files.list_child_names(spark, path):
        return create_empty_df(spark, schema)
    lines = spark.read.schema(schema).text(path)
    if files.exists(spark, f"{path}/{_PARTITION_DIGESTS_DIR}"):
        lookup_df = spark.read.parquet(f"{path}/{_PARTITION_DIGESTS_DIR}").distinct()
        for key in partition_keys:
            lines = lines.join(lookup_df.toDF(key, "_value"), key, "left")
            lines = lines.withColumn(key, F.coalesce("_value", key)).drop("_value")
    return lines.select(*schema.names)
