"""Jobs that build transform requests, generate their responses and decode their payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.operators import buffering, transform
from awardlake.operators.records import KNOWN_KEYS, unknown_keys, with_fields
from awardlake.sources import scratch
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN


def write_requests(
    messages: DataFrame, path: str, max_bytes: int = buffering.MAX_REQUEST_BYTES
) -> DataFrame:
    """Batch ``messages`` into request envelopes, write them to ``path`` and read them back."""
    requests = buffering.build_requests(messages, max_bytes)
    requests.write.parquet(path)
    return messages.sparkSession.read.schema(requests.schema).parquet(path)


def decode_requests(requests: DataFrame) -> DataFrame:
    """Return the known fields of each valid record, with its unknown key count as ``other_keys``."""
    records = transform.decode_valid_records(
        transform.explode_request_records(requests)
    )
    return with_fields(records, "payload").select(
        "invocation_id",
        "position",
        "record_id",
        *KNOWN_KEYS,
        F.size(unknown_keys()).alias("other_keys")
    )


def buffer_messages_into_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ``stream_messages`` into requests limited to 1 MB and a 60-second window."""
    messages = read_table(spark, data_dir, "stream_messages")
    return write_requests(messages, scratch.new_scratch_path(spark, "requests")).select(
        "window_start",
        "batch_number",
        "message_count",
        "payload_bytes",
        "first_sequence",
        "last_sequence",
    )


def transform_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transform's responses to ``transform_requests``, one row per record."""
    responses = transform.build_responses(
        read_table(spark, data_dir, "transform_requests")
    )
    response_records = responses.select(
        "invocation_id", F.posexplode("records").alias("position", "answer")
    )
    return response_records.select(
        "invocation_id",
        "position",
        "answer.record_id",
        "answer.result",
        F.col("answer.metadata.partition_keys")[DATE_COLUMN].alias(DATE_COLUMN),
        "answer.data",
    )


def transform_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid records each invocation would lose if one invalid record failed the whole batch."""
    return transform.call_outcomes(read_table(spark, data_dir, "transform_requests"))


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the base64 records in ``transform_requests`` into queryable rows."""
    return decode_requests(read_table(spark, data_dir, "transform_requests"))
