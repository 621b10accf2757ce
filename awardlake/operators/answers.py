"""Apply a user-supplied record transform and route each record based on its response.

A *transform* maps a DataFrame of records to a DataFrame of responses. A record has ``record_id``,
``arrived_at`` and base64-encoded ``data``. A response has ``record_id``, ``result``, the transformed
``data`` and a ``partition_keys`` map. Responses may be returned in any order and from any task.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from awardlake.functions import json_text, transport
from awardlake.functions.times import utc_date
from awardlake.operators import transform
from awardlake.operators.buffering import MAX_REQUEST_BYTES
from awardlake.operators.transform import FAILED, OK
from awardlake.sources.scratch import materialize_lookup_table, materialize
from awardlake.sources.zones import DATE_COLUMN

# Result for a record that is intentionally discarded: neither delivered nor quarantined.
DROPPED = "Dropped"

BAD_RESPONSE = "bad_response"
TRANSFORM_FAILED = "transform_failed"
PARTITIONING_FAILED = "partitioning_failed"

Transform = Callable[[DataFrame], DataFrame]

_RESPONSE_SCHEMA = (
    "record_id STRING, result STRING, data STRING, partition_keys MAP<STRING, STRING>"
)


def by_arrival_date(records: DataFrame) -> DataFrame:
    """Apply the default transform: encode each valid record as a JSON line, partitioned by UTC arrival date."""
    is_valid = F.isnull("error_type")
    return transform.decode_and_validate(records).select(
        "record_id",
        F.when(is_valid, OK).otherwise(FAILED).alias("result"),
        F.when(is_valid, F.expr(transport.encode_json_line("payload")))
        .otherwise(F.col("data"))
        .alias("data"),
        F.create_map(F.lit(DATE_COLUMN), utc_date("arrived_at")).alias(
            "partition_keys"
        ),
    )


def transform_from_handler(
    handler: Callable[[dict, None], dict], max_bytes: int = MAX_REQUEST_BYTES
) -> Transform:
    """Build a transform that invokes a Python handler on requests of up to ``max_bytes`` of payload.

    ``handler(event, context)`` receives ``records`` with ``recordId``, ``approximateArrivalTimestamp`` in
    milliseconds and ``data``. It must return ``records`` with ``recordId``, ``result``, ``data`` and
    ``metadata.partitionKeys``. If it raises or returns a malformed response, the whole request fails.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESPONSE_SCHEMA))

    def to_response_row(record: dict) -> dict:
        keys = (record.get("metadata") or {}).get("partitionKeys")
        return {**record, "record_id": record["recordId"], "partition_keys": keys}

    def invoke_handler(request: pa.RecordBatch) -> pa.RecordBatch:
        try:
            response = handler(
                {"records": request.drop_columns("size").to_pylist()}, None
            )
            return pa.RecordBatch.from_pylist(
                list(map(to_response_row, response["records"])), schema
            )
        except Exception:
            logging.getLogger("awardlake").exception(
                "The transform failed on %d records", len(request)
            )
            failures = [
                {"record_id": record_id, "result": FAILED}
                for record_id in request["recordId"].to_pylist()
            ]
            return pa.RecordBatch.from_pylist(failures, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            request_starts, remaining_bytes = [], -1
            for index, size in enumerate(batch["size"].to_pylist()):
                if size > remaining_bytes:
                    request_starts.append(index)
                    remaining_bytes = max_bytes
                remaining_bytes -= size
            yield from (
                invoke_handler(batch[start:end])
                for start, end in pairwise([*request_starts, len(batch)])
            )

    def apply_handler(records: DataFrame) -> DataFrame:
        arrival_expr = "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', arrived_at) AS approximateArrivalTimestamp"
        size_expr = "coalesce(octet_length(data) DIV 4 * 3, 0) AS size"
        return records.selectExpr(
            "record_id AS recordId", arrival_expr, "data", size_expr
        ).mapInArrow(process_batches, _RESPONSE_SCHEMA)

    return apply_handler


def match_responses(
    records: DataFrame, responses: DataFrame, partition_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``line`` and ``partition_keys`` for deliverable records, and failed ``records`` with an ``error_type``.

    The error is ``bad_response`` unless a record has exactly one response, with a known result and, for
    ``Ok``, a single JSON object as its data. It is ``partitioning_failed`` if a key is missing, null or empty.
    Responses with unknown ids are ignored. Responses are materialized once, so even a non-deterministic
    transform cannot put a record in both outputs. Only ids are shuffled, unless very many records are rejected.
    """
    result = F.col("result")
    keys = F.col("partition_keys").cast("map<string, string>")
    status = (
        F.when(result == DROPPED, DROPPED)
        .when(result == FAILED, TRANSFORM_FAILED)
        .when(~result.eqNullSafe(OK) | F.isnotnull("error_type"), BAD_RESPONSE)
        .when(F.forall(F.lit(list(partition_keys)), lambda key: keys[key] != ""), OK)
        .otherwise(PARTITIONING_FAILED)
    )
    materialized_df = materialize(
        responses.select("record_id", "result", "data", "partition_keys"), "answers"
    )
    validated_df = transform.decode_and_validate(materialized_df).select(
        "record_id",
        status.alias("verdict"),
        F.expr(json_text.to_single_line("payload")).alias("line"),
        keys,
    )
    validated_df = materialize(validated_df.where(F.isnotnull("record_id")), "verdicts")

    # After the union, the input record is the only row for its id with a null verdict.
    union_df = records.select("record_id").unionByName(
        validated_df.select("record_id", "verdict"), allowMissingColumns=True
    )
    matched_status = F.when(
        (F.count("*") == 2) & (F.count("verdict") == 1), F.max("verdict")
    )
    status_df = union_df.groupBy("record_id").agg(
        matched_status.otherwise(BAD_RESPONSE).alias("error_type")
    )
    rejected_df = materialize_lookup_table(
        status_df.where(F.col("error_type") != OK), "held-back"
    )
    valid_df = validated_df.where(F.col("verdict") == OK).join(
        rejected_df, "record_id", "anti"
    )
    quarantined_df = records.join(rejected_df, "record_id").where(
        F.col("error_type") != DROPPED
    )
    return valid_df.select("line", "partition_keys"), quarantined_df
