"""Tests that a crawl rescans its input only if some lines are too deeply nested or too long. All lines are synthetic."""

import pytest

from awardlake.operators import discovery
from awardlake.plans import crawler
from awardlake.sources import zones
from tests.support import to_multiset, explain_plan

SHALLOW_RECORD = '{"Category": "Peace", "Rest": []}'
DEEPLY_NESTED_RECORD = '{"Category": "Peace", "Rest": ' + "[" * 40 + "]" * 40 + "}"


@pytest.mark.parametrize(
    "lines, scans",
    [
        ([SHALLOW_RECORD, SHALLOW_RECORD, "{"], 1),
        ([SHALLOW_RECORD, DEEPLY_NESTED_RECORD, "{"], 2),
        ([DEEPLY_NESTED_RECORD, DEEPLY_NESTED_RECORD], 2),
    ],
)
def test_crawl_scans_twice_only_for_deeply_nested_records(
    spark, monkeypatch, lines, scans
):
    plans = []
    original_profile = discovery.profile_in_turn

    def profile_and_capture_plans(*args):
        for profile_df in original_profile(*args):
            plans.append(explain_plan(profile_df, "simple"))
            yield profile_df

    monkeypatch.setattr(discovery, "profile_in_turn", profile_and_capture_plans)
    raw_crawler = crawler.create_scratch_crawler(spark)
    zones.append_lines(
        spark.createDataFrame(
            [(line, "2025-03-01") for line in lines], zones.LINES_SCHEMA
        ),
        raw_crawler.path,
    )
    raw_crawler.crawl()
    assert sum(plan.count("FileScan text") for plan in plans) == scans
    assert to_multiset(
        raw_crawler.counts().select("category", "total_laureates")
    ) == to_multiset([("Peace", 2)])
    assert (
        spark.table(raw_crawler.name).filter("Category = 'Peace'").count()
        == spark.table(raw_crawler.name).count()
        == 2
    )
