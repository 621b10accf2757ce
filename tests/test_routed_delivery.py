"""Tests for delivery through a user-supplied transform. All records and invalid responses are synthetic."""

import base64
import json

import pytest
from pyspark.sql import functions as F

from awardlake.operators import answers
from awardlake.sources import files
from awardlake.sources.tables import read_table_stream
from awardlake.streaming import delivery
from awardlake.streaming.routed_delivery import deliver_transformed, read_routed_lines
from tests import support
from tests.odd_tables import TIMES
from tests.support import add_table_file, b64, to_multiset


def append_and_read_stream(spark, table_dir, *payloads: str):
    add_table_file(
        table_dir,
        "stream_messages",
        [(1, "key", TIMES[1], payload) for payload in payloads],
    )
    return read_table_stream(spark, str(table_dir), "stream_messages")


def test_match_responses_classifies_each_response_type(spark):
    record = b64('{"a":\n 1}\n')
    partition_keys = {"place": "here"}
    cases = {
        "lands": ([("Ok", record, partition_keys)], None),
        "dropped": ([("Dropped", None, None)], None),
        "failed": ([("Failed", record, partition_keys)], "transform_failed"),
        "unanswered": ([], "bad_response"),
        "answered twice": ([("Ok", record, partition_keys)] * 2, "bad_response"),
        "odd result": ([("Fine", record, partition_keys)], "bad_response"),
        "no result": ([(None, record, partition_keys)], "bad_response"),
        "no base64": ([("Ok", "{}", partition_keys)], "bad_response"),
        "two records": ([("Ok", b64("{}\n{}\n"), partition_keys)], "bad_response"),
        "no keys": ([("Ok", record, None)], "partitioning_failed"),
        "other key": ([("Ok", record, {"Place": "here"})], "partitioning_failed"),
        "empty key": ([("Ok", record, {"place": ""})], "partitioning_failed"),
    }
    response_rows = [
        (name, *response)
        for name, (responses, _) in cases.items()
        for response in responses
    ]
    response_rows += [
        (unknown_id, "Ok", record, partition_keys)
        for unknown_id in (None, "stray", "twin", "twin")
    ]
    schema = "record_id STRING, result STRING, data STRING, partition_keys MAP<STRING, STRING>"
    records_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("record_id"))
    valid_df, quarantined_df = answers.match_responses(
        records_df, spark.createDataFrame(response_rows[::-1], schema), ["place"]
    )
    assert valid_df.collect() == [('{"a":1}', partition_keys)]
    assert to_multiset(quarantined_df) == to_multiset(
        (name, error) for name, (_, error) in cases.items() if error
    )


def test_handler_sets_partitions_and_crash_recovery_writes_no_duplicates(
    spark, tmp_path
):
    def handler(event, context):
        def build_response(record):
            place = json.loads(base64.b64decode(record["data"]))["Place"]
            return {
                "recordId": "changed" if place == "lost" else record["recordId"],
                "result": "Ok",
                "data": base64.b64encode(b'{"Seen": true}\n').decode(),
                "metadata": {
                    "partitionKeys": {
                        "place": place,
                        "at": str(record["approximateArrivalTimestamp"]),
                    }
                },
            }

        return {
            "records": [build_response(record) for record in reversed(event["records"])]
        }

    def deliver(*payloads: str) -> None:
        messages_df = append_and_read_stream(spark, tmp_path, *payloads)
        deliver_transformed(
            messages_df,
            answers.transform_from_handler(handler, max_bytes=100),
            ["at", "place"],
            target_zones,
        )

    target_zones = delivery.Zones.under(str(tmp_path / "lake"))
    places = ["007", "007", "a/b=%20 {é}", "x" * 300, "y" * 300]
    with support.crash_after(files, "move_all", 3):
        deliver(*[json.dumps({"Place": place}) for place in [*places, "lost"]])
    deliver('{"Place": "beside a bad one"}', "{bad")

    arrival_ms = "1741478400000"
    assert (
        len(
            support.list_data_files(
                tmp_path / "lake" / "raw" / f"at={arrival_ms}" / "place=007"
            )
        )
        == 1
    )
    delivered_df = read_routed_lines(spark, target_zones.raw, ["at", "place"])
    assert to_multiset(delivered_df) == to_multiset(
        ('{"Seen": true}', arrival_ms, place) for place in places
    )
    failed_request_rows = [
        ("transform_failed", '{"Place": "beside a bad one"}'),
        ("transform_failed", "{bad"),
    ]
    assert to_multiset(
        delivery.read_failed_messages(spark, target_zones.errors)
    ) == to_multiset([("bad_response", '{"Place": "lost"}'), *failed_request_rows])


@pytest.mark.parametrize("keys", [[], ["a/b"], ["line"]])
def test_rejects_invalid_partition_keys(spark, tmp_path, keys):
    with pytest.raises(ValueError, match="plain names"):
        deliver_transformed(
            append_and_read_stream(spark, tmp_path),
            answers.by_arrival_date,
            keys,
            delivery.Zones.under(str(tmp_path)),
        )
