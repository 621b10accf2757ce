"""Tests for the sequence-numbered stream shared by all producers and consumers. All records are synthetic."""

import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from awardlake.functions.number_ranges import NumberRanges
from awardlake.plans import producer
from awardlake.sources import files, message_folder, settings
from awardlake.sources.drop_folder import LINES, stream_source_files
from awardlake.sources.manifests import Change, Manifest
from awardlake.streaming import delivery, redeliveries
from awardlake.streaming.producer import publish_new_files
from awardlake.streaming.spool import Consumer
from tests import support
from tests.support import to_multiset


def drop(source_dir, *values: int) -> str:
    source_dir.mkdir(exist_ok=True)
    (source_dir / f"{values[0]}.json").write_text(
        json.dumps([{"Value": value} for value in values])
    )
    return str(source_dir)


def collect_sequenced_values(messages_df) -> list[tuple[int, int]]:
    return sorted(
        (row.sequence_number, json.loads(row.payload)["Value"])
        for row in messages_df.collect()
    )


def test_sequence_numbers_increase_across_producers_and_crashes_with_independent_consumers(
    spark, tmp_path
):
    def publish_streaming(*values: int) -> None:
        source_files_df = stream_source_files(
            spark, drop(tmp_path / "watched", *values)
        )
        publish_new_files(source_files_df, stream_path, str(tmp_path / "watcher"))

    def consume(consumer_name: str) -> list[tuple[int, int]]:
        return collect_sequenced_values(
            Consumer(
                message_folder.stream_messages(spark, stream_path),
                str(tmp_path / consumer_name),
            ).run()
        )

    stream_path = str(tmp_path / "stream")
    expected = [(number, 10 * number) for number in range(1, 7)]
    publish_streaming(10, 20)
    assert consume("eager") == expected[:2]
    with support.crash_after(files, "move_all", 0):
        publish_streaming(30, 40)
    producer.publish(spark, drop(tmp_path / "once", 50), stream_path)
    publish_streaming(60)
    assert (consume("eager"), consume("eager"), consume("late")) == (
        expected[2:],
        [],
        expected,
    )


def test_manifest_commit_retries_on_version_conflict(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path / "zone"), "producers")
    attempted_versions = []
    for name in ("mine", "theirs"):
        (tmp_path / name).write_text(name)

    def plan_change(version: int) -> Change:
        if not attempted_versions:
            manifest.commit(
                lambda conflicting_version: Change(
                    str(tmp_path), {"theirs": str(conflicting_version)}
                )
            )
        attempted_versions.append(version)
        return Change(str(tmp_path), {"mine": str(version)})

    manifest.commit(plan_change)
    assert [
        (tmp_path / "zone" / str(version)).read_text() for version in attempted_versions
    ] == ["theirs", "mine"]


def test_large_jsonl_file_is_published_by_multiple_tasks(spark, tmp_path):
    stream_path = str(tmp_path / "stream")
    lines = [json.dumps({"Value": value}) for value in range(5000)]
    (tmp_path / "large.jsonl").write_text("\r\n".join([*lines, "{bad", "[]"]))
    with settings.preferring(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert producer.publish(
            spark, str(tmp_path / "large.jsonl"), stream_path, LINES
        ) == (5000, 2)
    messages_df = message_folder.read_messages(spark, stream_path)
    assert len(messages_df.inputFiles()) >= 5
    sequence_numbers, values = zip(*collect_sequenced_values(messages_df))
    assert (list(sequence_numbers), sorted(values)) == (
        list(range(1, 5001)),
        list(range(5000)),
    )
    errors_df = message_folder.read_unreadable_files(spark, stream_path).select(
        "status", "line"
    )
    assert to_multiset(errors_df) == to_multiset(
        [("bad_json", "{bad"), ("not_object", "[]")]
    )


def test_delivery_fails_on_missing_sequence_number(spark, tmp_path):
    (topic_dir := tmp_path / "stream" / "topic=records").mkdir(parents=True)
    pq.write_table(pa.table({"payload": ["{}", "{}"]}), topic_dir / "foreign.parquet")
    messages_df = message_folder.stream_messages(spark, str(topic_dir.parent))
    with pytest.raises(Exception, match="has no sequence_number"):
        redeliveries.deliver_numbered(messages_df, delivery.Zones.under(str(tmp_path)))


def test_number_ranges_match_set_semantics():
    rng, seen, packed = random.Random(5), set(), None
    for _ in range(200):
        numbers = [
            rng.choice([0, -(2**63) + 60, 2**63 - 61]) + rng.randint(-60, 60)
            for _ in range(5)
        ]
        ranges = NumberRanges(packed)
        assert [numbers[index] for index in ranges.add(np.array(numbers))] == sorted(
            set(numbers) - seen
        )
        seen, packed = seen.union(numbers), ranges.pack()
        assert len(ranges.firsts) == sum(number - 1 not in seen for number in seen)


def test_deduplication_keeps_state_small_and_forwards_late_messages(spark, tmp_path):
    input_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in ("arriving", "distinct", "progress")
    )
    payload = F.when(
        F.col("id") % 2 == 0, F.concat(F.unhex(F.lit("ff")).cast("string"), "id")
    ).alias("payload")
    on_time_df = spark.range(100_000).filter("id % 10000 <> 7")
    duplicates_df = spark.range(50_000).select(F.lit(8).alias("id"))
    for ids_df in (
        on_time_df.union(duplicates_df),
        spark.range(0, 100_000, 1).filter("id % 1000 < 10"),
    ):
        messages_df = ids_df.select(F.col("id").alias("sequence_number"), payload)
        messages_df.write.mode("append").parquet(input_path)
        redeliveries.forward_deduplicated(
            spark.readStream.schema(messages_df.schema).parquet(input_path),
            output_path,
            checkpoint_path,
        )

    forwarded_df = spark.read.parquet(output_path).withColumnRenamed(
        "sequence_number", "id"
    )
    aggregations = (
        F.count("*"),
        F.count_distinct("id"),
        F.count_if(F.col("payload").eqNullSafe(payload)),
    )
    assert forwarded_df.agg(*aggregations).first() == (100_000,) * 3
    state_sizes = (
        spark.read.format("statestore")
        .load(checkpoint_path)
        .selectExpr("length(to_json(value))")
        .collect()
    )
    assert len(state_sizes) <= 2 and max(state_sizes)[0] < 200
