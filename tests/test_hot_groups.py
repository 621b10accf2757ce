"""Test operators that distribute a skewed group across tasks against sequential Python implementations."""

import base64
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from awardlake.operators import buffering, groups, transform
from awardlake.operators.components import component_roots
from awardlake.sources import settings
from tests import support
from tests.support import at, to_multiset

START = at("2025-03-09 02:30:00")


def greedy_batches(messages, max_bytes: int) -> dict[tuple, list[int]]:
    batches, open_batches = defaultdict(list), {}
    for sequence_number, _, timestamp, payload in sorted(set(messages)):
        minute = timestamp.replace(second=0, microsecond=0)
        size = len(payload.encode())
        batch_number, batch_bytes = open_batches.get(minute, (1, None))
        if batch_bytes is not None and batch_bytes + size > max_bytes:
            batch_number, batch_bytes = batch_number + 1, None
        open_batches[minute] = batch_number, (batch_bytes or 0) + size
        batches[minute, batch_number].append(sequence_number)
    return batches


@pytest.mark.parametrize(
    "sizes",
    [[0, 0, 1, 7, 20, 33, 49, 50, 51, 99, 100, 101, 400], [25], [51], [0, 100, 101]],
    ids=["mixed", "exact fit", "one each", "edges"],
)
@pytest.mark.parametrize("parts_per_block", [3, buffering.PARTS_PER_BLOCK])
def test_batches_match_sequential_greedy_batching_per_minute(
    spark, monkeypatch, sizes, parts_per_block
):
    monkeypatch.setattr(buffering, "PARTS_PER_BLOCK", parts_per_block)
    rng = random.Random(len(sizes))
    minutes = [0] * 12 + [1, 1, 2] + list(range(3, 9))
    messages = [
        (
            i * 3,
            "key",
            START + timedelta(minutes=rng.choice(minutes), seconds=rng.random() * 59),
            "x" * rng.choice(sizes),
        )
        for i in range(150)
    ]
    messages += [(1, "key", START - timedelta(minutes=1), "é" * 51), *messages[:20]]
    rng.shuffle(messages)

    requests = buffering.build_requests(
        support.make_df(spark, "stream_messages", messages), 100
    ).collect()

    actual = {
        row[:2]: [int(record.record_id) for record in row.records] for row in requests
    }
    assert actual == greedy_batches(messages, 100)
    decoded = {
        (int(r.record_id), base64.b64decode(r.data).decode())
        for row in requests
        for r in row.records
    }
    assert decoded == {
        (sequence_number, payload) for sequence_number, _, _, payload in messages
    }


def test_builds_responses_from_batched_requests(spark):
    messages = [
        (1, "key", START, '{"Note": "' + "x" * 200 + '"}'),
        (2, "key", START, "{bad"),
    ]
    requests_df = buffering.build_requests(
        support.make_df(spark, "stream_messages", messages)
    )
    (response,) = transform.build_responses(requests_df).collect()
    assert [(r.record_id, r.result) for r in response.records] == [
        ("1", "Ok"),
        ("2", "Failed"),
    ]
    assert response.records[0].metadata.partition_keys == {
        "processing_date": "2025-03-09"
    }
    assert (
        base64.b64decode(response.records[0].data, validate=True).decode()
        == messages[0][3] + "\n"
    )


def test_prefix_sums_span_range_partitions_of_hot_key(spark):
    rows = [
        ("hot" if position % 4 else f"key {position % 3}", position, position % 7)
        for position in range(2000)
    ]
    df = spark.createDataFrame(rows, "key STRING, place INT, size INT")
    running_totals, expected = defaultdict(int), []
    for key, position, size in rows:
        expected.append((key, position, size, running_totals[key]))
        running_totals[key] += size

    with settings.preferring(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = groups.with_prefix_sums(
            df, ["key"], ["place"], {"before": F.col("size")}
        )
    assert len(result_df.inputFiles()) > 4
    assert to_multiset(result_df) == to_multiset(expected)


def test_group_aggregate_is_added_to_every_row(spark):
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50)
    )
    result_df = groups.with_group_aggregate(
        df, ["key"], "size", F.sum, F.lit(1), spread_by="id"
    )
    expected_df = (
        df.groupBy("key").count().select("key", F.col("count").alias("size"), "count")
    )
    assert to_multiset(result_df.groupBy("key", "size").count()) == to_multiset(
        expected_df
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000), 60)
    edges = list(zip(chain, chain[1:])) + [(5000, leaf) for leaf in range(4000, 4300)]
    edges += [(-1, -1), (-2, -3), (-3, -2)]
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 4000) for node in [*range(4001, 4300), 5000]] + [(-2, -3)]
    assert to_multiset(
        component_roots(spark.createDataFrame(edges, "node BIGINT, other BIGINT"))
    ) == to_multiset(expected)
