"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from awardlake.operators import summaries
from awardlake.plans import producer, requests
from awardlake.reports import awards, quality, raw_zone, traffic
from awardlake.sources import settings
from awardlake.sources.tables import read_table
from tests.support import explain_plan

ROW_LEVEL_QUERIES = [
    producer.field_defaults,
    requests.decode_payloads,
    requests.transform_record_batches,
    requests.transform_call_outcomes,
]
AGGREGATE_QUERIES = [
    awards.distinct_laureates_by_decade,
    awards.summary_subtotals,
    awards.top_countries_per_category,
    quality.repeated_award_records,
    raw_zone.nested_field_paths,
    raw_zone.normalize_column_names,
    raw_zone.raw_partition_inventory,
    traffic.error_zone_report,
    traffic.routing_key_audit,
]


def named(query) -> str:
    return query.__name__


def get_main_branch_plan(df) -> str:
    """Return the physical plan without the fallback JSON parser branch.

    Also assert that the fallback branch filters its rows before shuffling them.
    """
    main_lines = []
    fallback_lines = []
    fallback_depth = None
    for line in re.split(r"\n(?=[ :]*[:+]- )", explain_plan(df, "simple")):
        depth = len(line) - len(line.lstrip(" :+-"))
        if "FlatMapGroupsInArrow" in line:
            fallback_depth = depth
        elif fallback_depth is not None and depth > fallback_depth:
            fallback_lines.append(line)
        else:
            main_lines.append(line)
            fallback_depth = None
    assert not fallback_lines or re.search(
        r"(?s)Exchange.*Filter.*RLIKE", "\n".join(fallback_lines)
    )
    return "\n".join(main_lines)


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES, ids=named)
def test_row_level_queries_avoid_shuffles_and_parse_json_once(spark, odd_dir, query):
    plan = get_main_branch_plan(query(spark, odd_dir))
    assert "Exchange" not in plan
    assert plan.count("parseJson(concat") == 1


@pytest.mark.parametrize("query", ROW_LEVEL_QUERIES + AGGREGATE_QUERIES, ids=named)
def test_queries_avoid_slow_operators_and_stay_under_jit_method_limit(
    spark, odd_dir, query
):
    with settings.preferring(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = query(spark, odd_dir)
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
            get_main_branch_plan(result_df),
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(result_df, "codegen")
        )
    assert max(map(int, method_sizes)) < 8000


def test_summary_uses_column_pruning_filter_pushdown_and_partial_aggregation(
    spark, odd_dir
):
    plan = explain_plan(
        summaries.count_by_country(read_table(spark, odd_dir, "laureates"))
    )
    assert "ReadSchema: struct<category:string,birth_country:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(birth_country), Not(EqualTo(birth_country,))]"
        in plan
    )
    assert "partial_count" in plan


def test_delay_report_prunes_unused_nested_fields(spark, odd_dir):
    plan = explain_plan(traffic.late_landing_report(spark, odd_dir))
    assert "records:array<struct<arrived_at:timestamp_ntz>>" in plan


def test_preferred_settings_do_not_override_session_conf_and_are_reverted(spark):
    preferred_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    with settings.preferring(spark, preferred_conf):
        assert [spark.conf.get(key) for key in preferred_conf] == ["8", "8000"]
    assert [spark.conf.get(key, None) for key in preferred_conf] == ["8", None]
