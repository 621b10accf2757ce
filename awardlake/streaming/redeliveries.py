"""Deduplicate redelivered messages in the stream so they are not written and counted twice."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType

from awardlake.functions.number_ranges import NumberRanges
from awardlake.operators import buffering, transform
from awardlake.sources import files, manifests, scratch, zones
from awardlake.sources.tables import read_table_stream
from awardlake.streaming import delivery, runner
from awardlake.streaming.spool import Consumer

SEQUENCE_COLUMN = "sequence_number"

# Sequence numbers that differ only in this many low bits share a bucket, which keeps consecutive runs together.
_RUN_BITS = 16


def deduplicate_messages(
    messages: DataFrame, num_buckets: int, page_bits: int = 40
) -> DataFrame:
    """Deduplicate on ``sequence_number``, however late a message or duplicate arrives. A null key raises an error.

    Unbounded lateness rules out a watermark, so the state stores every number seen, as ranges. Each
    state row covers one hash bucket (``_lane``) of a page of ``2**page_bits`` numbers. Neither
    ``num_buckets`` nor ``page_bits`` can change for an existing checkpoint. The default page size suits
    long consecutive runs and sparse values such as timestamps; use smaller pages for many short,
    closely spaced runs. Each Arrow batch is deduplicated before the shuffle, so a message stuck in a
    retry loop cannot overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(
                np.unique(batch[SEQUENCE_COLUMN].to_numpy(), return_index=True)[1]
            )
            for batch in batches
        )

    def filter_unseen(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = NumberRanges(state.get[0] if state.exists else None)
        for chunk in chunks:
            yield chunk.iloc[seen.add(chunk[SEQUENCE_COLUMN].to_numpy())]
        state.update((seen.pack(),))

    # Cast to binary so pandas preserves invalid UTF-8, nullable integers and out-of-range timestamps.
    pandas_unsafe_types = StringType, IntegralType, TimestampNTZType
    original_types = {
        column.name: column.dataType
        for column in messages.schema
        if isinstance(column.dataType, pandas_unsafe_types)
    }
    binary_casts = {
        name: F.col(name).cast("string").cast("binary") for name in original_types
    }
    sequence_number = F.coalesce(
        F.col(SEQUENCE_COLUMN).cast("long"),
        F.raise_error(f"A message has no {SEQUENCE_COLUMN}"),
    )
    bucket = F.pmod(
        F.hash(F.shiftright(SEQUENCE_COLUMN, _RUN_BITS)), F.lit(num_buckets)
    )
    encoded_df = messages.withColumns(binary_casts | {SEQUENCE_COLUMN: sequence_number})
    keyed_df = encoded_df.withColumns(
        {"_page": F.shiftright(SEQUENCE_COLUMN, page_bits), "_lane": bucket}
    )
    deduplicated_df = (
        keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)
        .groupBy("_page", "_lane")
        .applyInPandasWithState(
            filter_unseen,
            keyed_df.schema.toNullable(),
            "ranges BINARY",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    restore_casts = {
        name: F.col(name).cast("string").cast(data_type)
        for name, data_type in original_types.items()
    }
    return deduplicated_df.withColumns(restore_casts).select(*messages.columns)


def _deduplicate_with_saved_config(messages: DataFrame, checkpoint: str) -> DataFrame:
    spark = messages.sparkSession
    num_buckets = files.get_or_create_text(
        spark, f"{checkpoint}/lanes", str(runner.get_num_state_partitions(spark))
    )
    return deduplicate_messages(messages, int(num_buckets))


def forward_deduplicated(
    messages: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> None:
    """Append the first occurrence of each message to ``path``, which a delivery job can use as its source."""
    spark = messages.sparkSession
    zones.claim_sink_path(spark, path, checkpoint)
    writer = _deduplicate_with_saved_config(messages, checkpoint).writeStream.format(
        "parquet"
    )
    with runner.use_rocksdb_state(spark):
        runner.run(
            writer.options(path=path, checkpointLocation=checkpoint), interval=interval
        )


def deliver_numbered(
    messages: DataFrame,
    target_zones: delivery.Zones,
    requests_path: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deliver each message exactly once and return the new ones. Earlier messages are not reread.

    If ``requests_path`` is set, messages are first batched into transform requests, which are stored there.
    """
    spark = messages.sparkSession

    def stage_batch(batch_df: DataFrame) -> dict[str, str]:
        if not requests_path:
            return delivery.stage(
                transform.validate_payloads(batch_df), "arrived_at", target_zones
            )
        requests = buffering.build_requests(batch_df)
        staging_path = manifests.new_staging_path(requests_path)
        requests.write.parquet(staging_path)
        records = transform.explode_request_records(
            spark.read.schema(requests.schema).parquet(staging_path)
        )
        return {
            requests_path: staging_path,
            **delivery.stage(
                transform.decode_and_validate(records), "arrived_at", target_zones
            ),
        }

    files.make_folders(
        spark, *filter(None, [target_zones.raw, target_zones.errors, requests_path])
    )
    consumer = Consumer(
        _deduplicate_with_saved_config(messages, target_zones.checkpoint),
        target_zones.checkpoint,
        "numbered-delivery",
    )
    with runner.use_rocksdb_state(spark):
        return consumer.run(stage_batch, interval)


def with_batch_numbers(messages: DataFrame, requests_path: str) -> DataFrame:
    """Add the ``batch_number`` of each message's request, numbered within its minute and consumer batch."""
    schema = "batch_number INT, records ARRAY<STRUCT<record_id: STRING>>"
    requests = messages.sparkSession.read.schema(schema).parquet(requests_path)
    batch_numbers_df = requests.select(
        "batch_number",
        F.explode(F.col("records.record_id").cast("array<long>")).alias(
            SEQUENCE_COLUMN
        ),
    )
    return messages.join(batch_numbers_df, SEQUENCE_COLUMN)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``stream_messages`` with redelivered messages removed."""
    root = scratch.new_scratch_path(spark, "distinct-messages")
    messages = read_table_stream(spark, data_dir, "stream_messages")
    forward_deduplicated(messages, f"{root}/messages", f"{root}/checkpoint")
    return spark.read.schema(messages.schema).parquet(f"{root}/messages")
