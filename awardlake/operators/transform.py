"""The record transform: decode, validate and frame each record, and assign its processing date.

Every step supports both batch and streaming input, and none shuffles records on the native parsing path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlake.functions import json_text, transport, unusual_json
from awardlake.functions.times import utc_date
from awardlake.operators.records import (
    with_pushdown_barrier,
    filter_valid_records,
    with_error_type,
)
from awardlake.operators.second_look import FALLBACK_COLUMN, split_with_fallback
from awardlake.sources.zones import DATE_COLUMN

OK = "Ok"
FAILED = "Failed"


def explode_request_records(requests_df: DataFrame) -> DataFrame:
    """Explode each request into one row per record, with its 0-based ``position``."""
    exploded_records = F.posexplode("records").alias("position", "element")
    return requests_df.select("invocation_id", "invoked_at", exploded_records).select(
        "invocation_id", "invoked_at", "position", "element.*"
    )


def _decode(df: DataFrame) -> DataFrame:
    stripped_df = df.drop("error_type").withColumn(
        "base64", F.expr(transport.strip_line_breaks("data"))
    )
    return stripped_df.withColumn("payload", F.expr(transport.decoded("base64")))


def _nullify_invalid_payloads(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        "payload", F.when(F.isnull("error_type"), F.col("payload"))
    ).drop("base64")


def decode_and_validate(df: DataFrame) -> DataFrame:
    """Decode the base64 in ``data``, adding either its JSON as ``payload`` or an ``error_type``."""
    decoding_error = transport.decoding_error("base64", "payload")
    return _nullify_invalid_payloads(
        with_error_type(_decode(df), "payload", decoding_error, sized_by="data")
    )


def decode_valid_records(df: DataFrame) -> DataFrame:
    """Return the rows with valid ``data``, adding the decoded ``payload`` and the parsed ``record``."""
    decoded_df = with_pushdown_barrier(
        _decode(df), "error_type", transport.decoding_error("base64", "payload")
    )
    return filter_valid_records(_nullify_invalid_payloads(decoded_df), "payload")


def validate_payloads(messages_df: DataFrame) -> DataFrame:
    """Add an ``error_type`` for each unencoded ``payload``; null if it is a valid record."""
    return with_error_type(
        messages_df,
        "payload",
        f"IF(NOT is_valid_utf8(payload), '{transport.BAD_UTF8}', NULL)",
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("error_type").isNull()).drop("error_type")


def to_raw_lines(
    records_df: DataFrame, timestamp_column: str, *passthrough_columns: Column
) -> DataFrame:
    """Format records as raw zone lines, with the UTC date of ``timestamp_column`` as the partition date."""
    return records_df.select(
        *passthrough_columns,
        F.expr(json_text.to_single_line("payload")).alias("line"),
        utc_date(timestamp_column).alias(DATE_COLUMN),
    )


def _with_fallback_validation(requests_df: DataFrame) -> DataFrame:
    """Add a validity flag for each oversized element of ``records``, using the fallback parser."""

    def validate_oversized(payloads: list[str | None]) -> list[bool | None]:
        return [text and not unusual_json.record_error(text) for text in payloads]

    payload_sql = transport.decoded(transport.strip_line_breaks("r.data"))
    is_oversized = json_text.is_oversized(payload_sql, sized_by="r.data")
    oversized_payloads_sql = (
        f"transform(records, r -> IF({is_oversized}, {payload_sql}, NULL))"
    )
    native_df, fallback_df = split_with_fallback(
        requests_df,
        f"exists(records, r -> {is_oversized})",
        oversized_payloads_sql,
        validate_oversized,
        "ARRAY<BOOLEAN>",
    )
    return native_df.unionByName(fallback_df, allowMissingColumns=True)


def _validate_records_sql() -> str:
    """Build the SQL equivalent of ``decode_and_validate`` for the ``records`` array, preserving its order."""
    stripped_sql = f"transform(records, r -> struct(r, {transport.strip_line_breaks('r.data')} AS base64))"
    decoded_sql = (
        f"transform({stripped_sql}, u -> "
        f"struct(u.r AS r, u.base64 AS base64, {transport.decoded('u.base64')} AS payload))"
    )
    is_valid_sql = (
        f"{transport.decoding_error('d.base64', 'd.payload')} IS NULL "
        f"AND coalesce(get({FALLBACK_COLUMN}, place), {json_text.record_error('d.payload')} IS NULL)"
    )
    return (
        f"transform({decoded_sql}, (d, place) -> struct(d.r.record_id AS record_id, d.r.data AS data, "
        f"d.payload AS payload, {is_valid_sql} AS good))"
    )


def build_responses(requests_df: DataFrame) -> DataFrame:
    """Build one response envelope per invocation, with its ``records`` in request order.

    A valid record is returned as a framed line with its processing date in its partition keys.
    An invalid one is returned unchanged and marked as failed, without affecting the other records.
    """
    response_record_sql = f"""struct(
        c.record_id AS record_id,
        IF(c.good, '{OK}', '{FAILED}') AS result,
        IF(c.good, {transport.encode_json_line("c.payload")}, c.data) AS data,
        IF(c.good, struct(map('{DATE_COLUMN}', {DATE_COLUMN}) AS partition_keys), NULL) AS metadata)"""
    dated_df = _with_fallback_validation(requests_df).withColumn(
        DATE_COLUMN, utc_date("invoked_at")
    )
    responses_df = with_pushdown_barrier(
        dated_df,
        "answers",
        f"transform({_validate_records_sql()}, c -> {response_record_sql})",
    )
    return responses_df.select("invocation_id", F.col("answers").alias("records"))


def call_outcomes(requests_df: DataFrame) -> DataFrame:
    """Return each invocation's outcome when a single invalid record fails the whole batch."""
    validated_df = with_pushdown_barrier(
        _with_fallback_validation(requests_df),
        "good",
        f"{_validate_records_sql()}.good",
    )
    counts_df = validated_df.select(
        "invocation_id",
        F.size("good").cast("bigint").alias("record_count"),
        F.size(F.array_remove("good", True)).cast("bigint").alias("bad_records"),
        F.nullif(F.array_position("good", False) - 1, F.lit(-1))
        .cast("int")
        .alias("first_bad_position"),
    )
    has_invalid_records = F.col("bad_records") > 0
    return counts_df.withColumns(
        {
            "outcome": F.when(has_invalid_records, FAILED).otherwise(OK),
            "good_records_lost": F.when(
                has_invalid_records, F.expr("record_count - bad_records")
            ).otherwise(0),
        }
    )


def first_deliveries(valid_df: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, keeping the earliest delivery and counting deliveries in ``copies``.

    Each record with a null id forms its own group, so such records are not merged and do not cause skew.
    """
    null_id_key = F.when(
        F.col("record_id").isNull(), F.struct("invocation_id", "position")
    )
    delivery = F.struct("invoked_at", "invocation_id", "position", "payload")
    deduplicated_df = valid_df.groupBy("record_id", null_id_key.alias("place")).agg(
        F.min(delivery).alias("first"), F.count("*").alias("copies")
    )
    return deduplicated_df.select("record_id", "first.*", "copies")


def latest_failures(failed_df: DataFrame) -> DataFrame:
    """Return each record's latest ``failed_at`` and ``data``, with its number of distinct ``failures``."""
    distinct_failures_df = failed_df.groupBy("record_id", "failed_at").agg(
        F.max("data").alias("data")
    )
    latest_df = distinct_failures_df.groupBy("record_id").agg(
        F.max(F.struct("failed_at", "data")).alias("latest"),
        F.count("*").alias("failures"),
    )
    return latest_df.select("record_id", "latest.*", "failures")
