"""Test that live table results are independent of micro-batch boundaries and restarts."""

import json

import pytest

from awardlake.sources.tables import read_table, read_table_stream
from awardlake.streaming import live_summaries, live_table, monitors
from tests import support
from tests.odd_tables import TABLES, TIMES
from tests.support import add_table_file, at, to_multiset


@pytest.mark.parametrize(
    ("build", "table"),
    [
        (live_summaries.live_decade_counts, "stream_messages"),
        (live_summaries.live_awards, "stream_messages"),
        (live_summaries.live_country_summary, "transform_requests"),
        (monitors.live_traffic, "stream_messages"),
        (monitors.live_failures, "transform_requests"),
        (monitors.live_new_fields, "stream_messages"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_streaming_result_matches_batch_across_restarts(
    spark, tmp_path, odd_dir, build, table
):
    def build_live_table():
        return build(
            read_table_stream(spark, str(tmp_path), table, maxFilesPerTrigger=1),
            str(tmp_path / "live"),
        )

    add_table_file(tmp_path, table, TABLES[table][1::3])
    build_live_table().run()
    add_table_file(tmp_path, table, TABLES[table][0::3])
    add_table_file(tmp_path, table, TABLES[table][2::3])

    batch_df = build(
        read_table(spark, odd_dir, table), str(tmp_path / "unused")
    ).aggregate
    assert to_multiset(build_live_table().run()) == to_multiset(batch_df)


@pytest.mark.parametrize("max_behind", [0, 50], ids=["written afresh", "upserted"])
def test_syncing_lagging_table_is_idempotent(spark, tmp_path, monkeypatch, max_behind):
    def append_message(sequence_number, name, sex):
        payload = json.dumps({"Full Name": name, "Sex": sex})
        add_table_file(
            tmp_path, "stream_messages", [(sequence_number, "key", TIMES[0], payload)]
        )

    monkeypatch.setattr(live_table, "_MAX_BATCHES_BEHIND", max_behind)
    append_message(5, "A", "newer")
    messages_df = read_table_stream(spark, str(tmp_path), "stream_messages")
    awards = live_summaries.live_awards(messages_df, str(tmp_path / "live"))
    awards.run()

    append_message(1, "A", "older and late")
    append_message(7, "B", None)
    awards.start().awaitTermination()
    awards.sync()
    awards.sync()

    assert awards.table.version() == 2
    assert to_multiset(awards.read().select("full_name", "latest.sex")) == to_multiset(
        [("A", "newer"), ("B", None)]
    )


def test_late_message_merges_two_sessions(spark, tmp_path):
    def append_and_sessionize(*times):
        add_table_file(
            tmp_path,
            "stream_messages",
            [(1, "key", at(f"2025-03-01 {time}"), "é") for time in times],
        )
        messages_df = read_table_stream(spark, str(tmp_path), "stream_messages")
        traffic_df = monitors.live_traffic(messages_df, str(tmp_path / "live")).run()
        return sorted(
            monitors.sessionize_traffic(traffic_df)
            .select("message_count", "payload_bytes")
            .collect()
        )

    assert append_and_sessionize("10:00:30", "10:02:30", "10:03:30.001") == [(1, 2)] * 3
    assert append_and_sessionize("10:01:30") == [(1, 2), (3, 6)]


def test_stores_only_unknown_names(spark, tmp_path):
    laureates_df = support.make_df(
        spark,
        "laureates",
        [support.make_laureate(full_name=name) for name in ("A", None)],
    )
    for sequence_number, name in [(9, "B"), (2, "A"), (3, "B")]:
        add_table_file(
            tmp_path,
            "stream_messages",
            [(sequence_number, "key", TIMES[0], json.dumps({"Full Name": name}))],
        )
        messages_df = read_table_stream(spark, str(tmp_path), "stream_messages")
        new_names_df = live_summaries.live_new_names(
            messages_df, laureates_df, str(tmp_path / "live")
        ).run()
    assert to_multiset(new_names_df.select("full_name", "first.sequence_number")) == {
        ("B", 3): 1
    }
