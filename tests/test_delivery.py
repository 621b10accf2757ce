"""Tests for publishing and delivery under restarts, task failures and raw zone outages.

All malformed records are synthetic.
"""

import itertools
import json
import threading
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timezone

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from awardlake.operators.publishing import messages_and_notices
from awardlake.operators.summaries import GENDER
from awardlake.plans import loading, producer
from awardlake.plans.lake import Lake, read_summary, run_pipeline
from awardlake.sources import broker, catalog, files, message_folder, tables, zones
from awardlake.sources.drop_folder import stream_source_files
from awardlake.sources.tables import read_table, read_table_stream
from awardlake.streaming import buffered, delivery, redeliveries
from awardlake.streaming.producer import publish_new_files
from tests import support
from tests.odd_tables import VALID_RECORDS, TIMES
from tests.support import add_table_file, b64, to_multiset

FAILURE_ROW = (
    "id",
    "transform-failed",
    1,
    TIMES[1],
    TIMES[1],
    "timed out",
    b64('{"Year": 1904}'),
)


def message(number: int, payload: str | None = None) -> tuple:
    return number, "key", TIMES[number % 2], payload or json.dumps({"Number": number})


def landed(spark, raw_path: str) -> Counter:
    return Counter(
        json.loads(row.line)["Number"]
        for row in zones.read_lines(spark, raw_path).collect()
    )


def failed(spark, errors_path: str) -> Counter:
    return to_multiset(delivery.read_failed_messages(spark, errors_path))


@pytest.fixture
def into(tmp_path) -> delivery.Zones:
    return delivery.Zones.under(str(tmp_path / "lake"))


@pytest.fixture
def messages(spark, tmp_path):
    """Return a streaming DataFrame over the ``stream_messages`` files that a test adds to ``tmp_path``."""
    add_table_file(tmp_path, "stream_messages", [])
    return read_table_stream(spark, str(tmp_path), "stream_messages")


@pytest.mark.parametrize("fixture", ["data_dir", "odd_dir", "empty_dir"])
def test_every_record_is_published_unmodified(spark, request, fixture):
    input_dir = request.getfixturevalue(fixture)
    expected = []
    for file in support.table_rows(input_dir, "source_files"):
        for position, text in support.parse_file_records(file["content"]):
            category = support.get_field_text(text, "Category")
            key = "Unknown" if category is None else category
            expected.append(
                (file["file_path"], position, key, len(json.loads(text)), text)
            )
    assert to_multiset(producer.publish_source_files(spark, input_dir)) == to_multiset(
        expected
    )


def test_unreadable_files_are_reported_without_failing_publish(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    stream_path = str(tmp_path / "stream")
    (drop_dir / "nested").mkdir(parents=True)
    (drop_dir / "nested" / "good.json").write_text(
        f"[{VALID_RECORDS[0]}, 1, {VALID_RECORDS[7]}]", encoding="utf-8"
    )
    (drop_dir / "object.json").write_text(VALID_RECORDS[0])
    (drop_dir / "latin.json").write_bytes('[{"Full Name": "é"}]'.encode("latin-1"))
    (drop_dir / "nested" / "empty.json").touch()
    (drop_dir / "_hidden.json").write_text(f"[{VALID_RECORDS[0]}]")

    assert producer.publish(spark, str(drop_dir), stream_path) == (2, 4)
    unreadable_df = message_folder.read_unreadable_files(spark, stream_path)
    statuses_df = unreadable_df.select(
        F.substring_index("file_path", "/", -1), "status"
    )
    skipped = [("empty.json", "bad_json"), ("_hidden.json", "hidden_name")]
    assert to_multiset(statuses_df) == to_multiset(
        [("object.json", "not_array"), ("latin.json", "bad_json"), *skipped]
    )


def test_watched_file_is_published_once(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    stream_path = str(tmp_path / "stream")
    drop_dir.mkdir()
    json_array = f"[{VALID_RECORDS[0]}]"
    arrivals = [
        ("a", json_array, (1, 0)),
        ("b", "[", (0, 1)),
        ("c", json_array, (1, 0)),
        ("c", json_array, (0, 0)),
    ]
    for name, content, expected_counts in arrivals:
        (drop_dir / f"{name}.json").write_text(content)
        files_df = stream_source_files(spark, str(drop_dir))
        assert (
            publish_new_files(files_df, stream_path, str(tmp_path / "progress"))
            == expected_counts
        )
    assert message_folder.read_messages(spark, stream_path).count() == 2


def test_delivery_resumes_after_crash_before_commit(spark, tmp_path, messages, into):
    add_table_file(
        tmp_path,
        "stream_messages",
        [message(1), message(2), message(2), message(3, "{bad")],
    )
    delivery.deliver_messages(messages, into)
    for commit_file in (tmp_path / "lake" / "checkpoint").glob("*/commits/*0*"):
        commit_file.unlink()

    add_table_file(tmp_path, "stream_messages", [message(4), message(5, "[]")])
    delivery.deliver_messages(messages, into)
    delivery.deliver_messages(messages, into)

    assert landed(spark, into.raw) == {1: 1, 2: 2, 4: 1}
    assert failed(spark, into.errors) == to_multiset(
        [("bad_json", "{bad"), ("not_object", "[]")]
    )
    partitions = {
        file.parent.name for file in support.list_data_files(tmp_path / "lake" / "raw")
    }
    assert partitions == {"processing_date=2025-03-08", "processing_date=2025-03-09"}


def test_task_retries_do_not_duplicate_records(spark, tmp_path, messages, into):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise SystemExit(1)

    for start in (0, 100):
        add_table_file(
            tmp_path, "stream_messages", map(message, range(start, start + 100))
        )
    delivery.deliver_messages(
        messages.mapInArrow(fail_at_end_of_first_attempt, messages.schema), into
    )
    assert landed(spark, into.raw) == Counter(range(200))


def test_records_round_trip_through_broker_schema(spark, tmp_path, into):
    source_files = [
        ("good", TIMES[0], '[{"Category": "Arts", "Number": 1}]'),
        ("broken", TIMES[0], "["),
    ]
    (sent,) = broker.to_broker_records(
        messages_and_notices(support.make_df(spark, "source_files", source_files))
    ).collect()
    assert sent.key == "Arts"

    timestamp = TIMES[1].replace(tzinfo=timezone.utc)
    values = [sent.value.encode(), b'{"Number": "\xff"}', None]
    topic_rows = [
        (sent.key.encode(), value, partition, 0, timestamp)
        for partition, value in enumerate(values)
    ]
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    spark.createDataFrame(topic_rows, schema).write.parquet(str(tmp_path / "topic"))
    received_df = broker.from_broker_records(
        spark.readStream.schema(schema).parquet(str(tmp_path / "topic"))
    )
    delivery.deliver_messages(received_df, into)

    lines_df = zones.read_lines(spark, into.raw).select("processing_date", "line")
    assert to_multiset(lines_df) == to_multiset([("2025-03-09", sent.value)])
    errors_df = spark.read.parquet(into.errors).select(
        "sequence_number", "error_type", F.hex("payload")
    )
    assert to_multiset(errors_df) == to_multiset(
        [(1, "bad_utf8", values[1].hex().upper()), (2, "bad_json", None)]
    )


def test_redeliveries_are_deduplicated_across_restarts(spark, tmp_path, messages):
    output_path = str(tmp_path / "distinct")
    for sequence_numbers in ([5, 5, 9], [9, 1, 5]):
        add_table_file(tmp_path, "stream_messages", map(message, sequence_numbers))
        redeliveries.forward_deduplicated(
            messages, output_path, str(tmp_path / "progress")
        )
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        map(message, [1, 5, 9])
    )


def test_loaders_can_share_zone_but_jobs_cannot_share_checkpoint(
    spark, tmp_path, messages, into
):
    lines_df = spark.createDataFrame(
        [(message(0)[3], "2025-03-09")], zones.LINES_SCHEMA
    )
    zones.append_lines(lines_df, into.raw)
    add_table_file(tmp_path, "stream_messages", [message(1)])
    delivery.deliver_messages(messages, into)
    zones.append_lines(lines_df, into.raw)
    assert landed(spark, into.raw) == {0: 2, 1: 1}

    with pytest.raises(ValueError, match="progress of a delivery job"):
        buffered.BufferedDelivery(messages, into)
    with pytest.raises(ValueError, match="already holds files"):
        redeliveries.forward_deduplicated(
            messages, into.raw, str(tmp_path / "forwarding")
        )
    (tmp_path / "logged" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="written by a stream"):
        zones.append_lines(lines_df, str(tmp_path / "logged"))


def test_interrupted_file_commit_completes_exactly_once(
    spark, tmp_path, messages, into
):
    add_table_file(
        tmp_path, "stream_messages", [message(1), message(2), message(3, "{bad")]
    )
    with support.crash_after(files, "move_all", 0):
        delivery.deliver_messages(messages, into)
    assert landed(spark, into.raw) == {}
    delivery.deliver_messages(messages, into)
    assert (landed(spark, into.raw), failed(spark, into.errors)) == (
        {1: 1, 2: 1},
        {("bad_json", "{bad"): 1},
    )


def test_all_loaders_append_to_one_lake_and_only_changed_partitions_are_read(
    spark, tmp_path
):
    def refresh_and_count() -> tuple[list[str], int]:
        changed_dates = run_pipeline(
            spark, str(tmp_path / "input"), lake, database, at_file_time=True
        )
        return (
            changed_dates,
            read_summary(spark, database, GENDER)
            .agg(F.sum("total_laureates"))
            .first()[0],
        )

    lake = Lake(str(tmp_path / "lake"))
    database = catalog.create_scratch_database(spark)
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "first.json").write_text('[{"Year": 1901}, {"Year": 1902}]')
    assert refresh_and_count()[1] == 2

    # Corrupt the delivered file so that re-reading its partition would drop its records from the total.
    (delivered_file,) = support.list_data_files(tmp_path / "lake" / "raw")
    delivered_file.write_bytes(b"x" * delivered_file.stat().st_size)
    backlog_df = support.make_df(
        spark, "source_files", [("old", TIMES[0], '[{"Year": 1903}]')]
    )
    for run_name, expected_dates in (
        ("first", ["2025-03-08", "2025-03-09"]),
        ("second", []),
    ):
        loading.backfill(backlog_df, lake.raw)
        loading.replay(
            support.make_df(spark, "failed_records", [FAILURE_ROW]),
            lake.raw,
            str(tmp_path / run_name),
        )
        assert refresh_and_count() == (expected_dates, 4)


def test_backlog_micro_batches_and_output_files_are_sized_by_bytes(
    spark, tmp_path, into, monkeypatch
):
    for start in range(0, 800, 100):
        add_table_file(
            tmp_path, "stream_messages", map(message, range(start, start + 100))
        )
    delivery.deliver_messages(
        read_table_stream(spark, str(tmp_path), "stream_messages"), into
    )
    assert len(support.list_data_files(tmp_path / "lake" / "raw")) == 2

    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    bounded_zones = delivery.Zones.under(str(tmp_path / "bounded"))
    delivery.deliver_messages(
        read_table_stream(spark, str(tmp_path), "stream_messages"), bounded_zones
    )
    assert (
        len(
            list(
                (tmp_path / "bounded" / "checkpoint" / "raw" / "commits").glob("[0-9]")
            )
        )
        == 8
    )
    assert (
        landed(spark, bounded_zones.raw)
        == landed(spark, into.raw)
        == Counter(range(800))
    )


def test_valid_and_quarantined_counts_sum_to_input_count(spark, odd_dir, into):
    delivery.deliver_requests(
        read_table_stream(spark, odd_dir, "transform_requests"), into
    )
    records_df = read_table(spark, odd_dir, "transform_requests").select(
        F.explode("records")
    )
    valid_count = zones.read_lines(spark, into.raw).count()
    error_count = spark.read.parquet(into.errors).count()
    assert (
        valid_count and error_count and valid_count + error_count == records_df.count()
    )


@pytest.mark.parametrize("limit", [{"size_bytes": 1000}, {"interval_seconds": 3}])
def test_buffer_flushes_on_size_or_interval(spark, tmp_path, messages, into, limit):
    def wait_until(condition) -> None:
        deadline = time.monotonic() + 50
        while not condition():
            assert time.monotonic() < deadline and not wait([future], 0.5).done

    job = buffered.BufferedDelivery(messages, into, buffered.BufferConfig(**limit))
    stop_event = threading.Event()
    flush_marker = tmp_path / "lake" / "checkpoint" / "done" / "1"
    add_table_file(tmp_path, "stream_messages", [message(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, stop_event)
        try:
            if "size_bytes" in limit:
                wait_until(lambda: job.consumer.waiting().count())
                time.sleep(3)
                assert not flush_marker.exists()
                add_table_file(tmp_path, "stream_messages", map(message, range(2, 100)))
            wait_until(flush_marker.exists)
            assert landed(spark, into.raw) == Counter(
                range(1, 100) if "size_bytes" in limit else [1]
            )
            add_table_file(tmp_path, "stream_messages", [message(0)])
        finally:
            stop_event.set()
        future.result()
    assert landed(spark, into.raw) == Counter(
        range(100 if "size_bytes" in limit else 2)
    )


def test_flush_retries_through_short_outage(spark, tmp_path, messages, into):
    blocking_file = tmp_path / "lake" / "raw"
    sleep_counter = itertools.count(1)
    blocking_file.parent.mkdir()
    blocking_file.touch()
    add_table_file(tmp_path, "stream_messages", [message(1)])
    buffered.BufferedDelivery(
        messages,
        into,
        sleep=lambda _: next(sleep_counter) == 2 and blocking_file.unlink(),
    ).flush()
    assert (landed(spark, into.raw), failed(spark, into.errors)) == ({1: 1}, {})


def test_outage_does_not_quarantine_records_delivered_before_crash(
    spark, tmp_path, messages, into
):
    job = buffered.BufferedDelivery(
        messages, into, buffered.BufferConfig(retry_seconds=0)
    )
    add_table_file(tmp_path, "stream_messages", [message(1)])
    with support.crash_after(files, "move_all", 3):
        job.flush()
    blocking_file = tmp_path / "lake" / "raw" / "processing_date=2025-03-08"
    blocking_file.touch()
    add_table_file(tmp_path, "stream_messages", [message(2)])
    job.flush()
    blocking_file.unlink()
    job.flush()
    assert landed(spark, into.raw) == {1: 1}
    assert failed(spark, into.errors) == to_multiset(
        [("delivery_failed", message(2)[3])]
    )


def test_outage_does_not_quarantine_in_doubt_batch_after_crash(
    spark, tmp_path, messages, into
):
    job = buffered.BufferedDelivery(
        messages, into, buffered.BufferConfig(retry_seconds=0)
    )
    add_table_file(tmp_path, "stream_messages", [message(1)])
    with support.crash_after(files, "move_all", 3):
        job.flush()
    assert landed(spark, into.raw) == {1: 1}
    raw_dir = tmp_path / "lake" / "raw"
    moved_raw_dir = raw_dir.rename(tmp_path / "out-of-reach")
    raw_dir.touch()
    add_table_file(tmp_path, "stream_messages", [message(2)])
    with pytest.raises(FileNotFoundError):
        job.flush()
    raw_dir.unlink()
    moved_raw_dir.rename(raw_dir)
    job.flush()
    assert (landed(spark, into.raw), failed(spark, into.errors)) == ({1: 1, 2: 1}, {})


def test_long_outage_quarantines_records_and_replay_is_idempotent(
    spark, tmp_path, messages, into
):
    blocking_file = tmp_path / "lake" / "raw"
    blocking_file.parent.mkdir()
    blocking_file.touch()
    job = buffered.BufferedDelivery(
        messages, into, buffered.BufferConfig(retry_seconds=0)
    )
    add_table_file(tmp_path, "stream_messages", [message(1), message(2, "{bad")])
    job.flush()
    blocking_file.unlink()
    add_table_file(tmp_path, "stream_messages", [message(3)])
    job.flush()

    assert landed(spark, into.raw) == {3: 1}
    assert failed(spark, into.errors) == to_multiset(
        [("delivery_failed", message(1)[3]), ("bad_json", "{bad")]
    )

    replay_path = str(tmp_path / "replayed")
    for run_name in ("first", "second"):
        failures_df = loading.read_failures(spark, into.errors)
        loading.replay(failures_df, replay_path, str(tmp_path / run_name))
        assert landed(spark, replay_path) == {1: 1}
        assert to_multiset(
            spark.read.parquet(str(tmp_path / run_name)).select("status", "data")
        ) == {("bad_json", b64("{bad")): 1}


def test_retried_record_is_deduplicated_to_earliest_invocation(spark, tmp_path):
    def make_record(record_id, number):
        return {
            "record_id": record_id,
            "arrived_at": None,
            "data": b64(message(number)[3]),
        }

    invocations = [
        ("later", TIMES[1], [make_record("a", 1), make_record(None, 2)]),
        ("sooner", TIMES[0], [make_record("a", 3), make_record(None, 2)]),
    ]
    loading.load_deduplicated(
        support.make_df(spark, "transform_requests", invocations), str(tmp_path / "raw")
    )
    assert landed(spark, str(tmp_path / "raw")) == {3: 1, 2: 2}
