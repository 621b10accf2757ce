"""Test sketch-based and sampled estimates against exact values computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from awardlake.reports import estimates
from awardlake.sources import settings
from tests.support import table_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def people(rows) -> int:
    return len({row["laureate_id"] for row in rows} - {None})


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_laureates_by_country_and_category(spark, folder):
    groups = defaultdict(list)
    for row in table_rows(folder, "laureates"):
        if row["birth_country"]:
            groups[row["birth_country"], row["category"]].append(row)
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_laureates(spark, folder).collect()
    }
    assert actual == {
        key: (len(rows), about(people(rows))) for key, rows in groups.items()
    }


def test_approx_distinct_laureates_daily_weekly_and_cumulative(spark, folder):
    rows = table_rows(folder, "laureates")

    def get_window_rows(end_date: str, days: int):
        start_date = str(date.fromisoformat(end_date) - timedelta(days - 1))
        return [row for row in rows if start_date <= row["processing_date"] <= end_date]

    expected = {
        day: (
            len(get_window_rows(day, 1)),
            *[about(people(get_window_rows(day, days))) for days in (1, 7, 10_000)],
        )
        for day in {row["processing_date"] for row in rows}
    }
    actual = estimates.approx_laureates_to_date(spark, folder).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_daily_sketches_are_compact_and_idempotent(spark, tmp_path):
    def make_daily_df(day: int):
        ids_df = spark.range(day * 100_000, day * 100_000 + 200_000).toDF("laureate_id")
        return ids_df.withColumn("processing_date", F.lit(f"2025-03-0{day}"))

    sketch_store = estimates.DailyPeopleSketches(spark, str(tmp_path))
    for day in (1, 2, 2):
        sketch_store.add(make_daily_df(day))
    latest_row = sketch_store.estimates().orderBy("processing_date").collect()[-1]
    assert latest_row[1:] == (200_000, about(200_000), about(300_000), about(300_000))
    assert (
        sketch_store.sketches.read().agg(F.max(F.length("people"))).first()[0] < 17_000
    )


def test_delay_percentiles(spark, folder):
    delays_by_date = defaultdict(list)
    for invocation in table_rows(folder, "transform_requests"):
        for record in invocation["records"]:
            if record and record["arrived_at"]:
                delay_ms = (
                    invocation["invoked_at"] - record["arrived_at"]
                ) // timedelta(milliseconds=1)
                delays_by_date[str(invocation["invoked_at"].date())].append(delay_ms)

    actual = estimates.approx_delivery_delay(spark, folder).collect()
    assert {row.processing_date for row in actual} == set(delays_by_date)
    for row in actual:
        delays = delays_by_date[row.processing_date]
        assert (row.record_count, row.max_ms) == (len(delays), max(delays))
        for quantile, estimate in [
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ]:
            assert estimate in delays
            assert sum(delay_ms < estimate for delay_ms in delays) <= (
                quantile + 0.005
            ) * len(delays)
            assert sum(delay_ms <= estimate for delay_ms in delays) >= (
                quantile - 0.005
            ) * len(delays)


def assert_heavy_hitters(actual, name_counts: Counter):
    total = name_counts.total()
    assert {name for name, count in name_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, total_rows in actual:
        assert total_rows == total
        assert name_counts[name] >= 0.001 * total
        assert abs(estimate - name_counts[name]) <= 0.001 * total


def test_frequent_names(spark, folder):
    name_counts = Counter(
        row["full_name"] for row in table_rows(folder, "laureates") if row["full_name"]
    )
    assert_heavy_hitters(
        estimates.approx_frequent_laureates(spark, folder).collect(), name_counts
    )


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_col = F.expr(
        "CASE WHEN id < 700 THEN 'early' WHEN id % 490 = 0 THEN 'spread' ELSE string(id) END"
    )
    df = spark.range(300_000, numPartitions=3).select(name_col.alias("full_name"))
    name_counts = Counter(row.full_name for row in df.collect())
    with settings.preferring(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_heavy_hitters(estimates.frequent_names(df).collect(), name_counts)


def test_sampled_estimates_are_close_to_exact_counts(spark, folder):
    counts = Counter(
        row["birth_country"]
        for row in table_rows(folder, "laureates")
        if row["birth_country"]
    )
    actual = estimates.sampled_country_summary(spark, folder).collect()
    estimated = Counter({row.birth_country: row.estimated_laureates for row in actual})
    assert set(estimated) <= set(counts)
    per_country = [(estimated[country], count) for country, count in counts.items()]
    for estimate, count in [*per_country, (estimated.total(), counts.total())]:
        assert abs(estimate - count) <= 30 + 15 * math.sqrt(count)
    assert all(row.standard_error == math.sqrt(90 * row.sampled_rows) for row in actual)
