"""Compare every exact-result query with its DuckDB reference SQL on generated, edge-case and empty tables."""

import pytest

from awardlake.plans import (
    columnar,
    crawler,
    erasure,
    incremental,
    lake,
    loading,
    producer,
    requests,
    retention,
    summary_jobs,
)
from awardlake.plans import duckdb_sql as plans_sql
from awardlake.reports import awards, identity, quality, raw_zone, traffic
from awardlake.reports import duckdb_sql as reports_sql
from awardlake.streaming import delivery, live_summaries, monitors, redeliveries
from awardlake.streaming import duckdb_sql as streaming_sql
from tests.support import assert_matches_sql

CASES = {
    producer.field_defaults: plans_sql.FIELD_DEFAULTS,
    producer.publish_only_new_records: plans_sql.NEW_AWARD_MESSAGES,
    requests.buffer_messages_into_batches: plans_sql.REQUEST_BATCHES,
    requests.transform_record_batches: plans_sql.TRANSFORM_RESPONSES,
    requests.transform_call_outcomes: plans_sql.CALL_OUTCOMES,
    requests.decode_payloads: plans_sql.DECODED_RECORDS,
    loading.backfill_source_files: plans_sql.BACKFILLED_COUNTS,
    loading.land_retried_records_once: plans_sql.FIRST_DELIVERIES,
    loading.replay_failed_records: plans_sql.REPLAY_VERDICTS,
    summary_jobs.laureates_by_gender: plans_sql.GENDER_SUMMARY,
    summary_jobs.laureates_by_decade: plans_sql.DECADE_SUMMARY,
    summary_jobs.laureates_by_country: plans_sql.COUNTRY_SUMMARY,
    summary_jobs.sorted_summary_rows: plans_sql.SUMMARY_POSITIONS,
    columnar.raw_zone_to_parquet: plans_sql.NORMALIZED_LINES,
    summary_jobs.summaries_from_raw_zone: plans_sql.RAW_ZONE_SUMMARIES,
    summary_jobs.reconcile_summaries: plans_sql.RECONCILIATION,
    crawler.catalog_raw_zone: plans_sql.RAW_COLUMNS,
    crawler.recrawl_raw_zone: plans_sql.SCHEMA_CHANGES,
    crawler.recent_landings_by_category: plans_sql.RECENT_LANDINGS,
    crawler.catalog_processed_zone: plans_sql.PROCESSED_PARTITIONS,
    incremental.merge_new_day_into_summary: plans_sql.MERGED_COUNTRY_SUMMARY,
    incremental.refresh_touched_year_partitions: plans_sql.REFRESHED_YEARS,
    columnar.export_laureates_by_country: plans_sql.COUNTRY_PARTITIONS,
    lake.lake_end_to_end: plans_sql.FILE_SUMMARIES,
    lake.lake_from_all_loaders: plans_sql.ALL_LOADERS_GENDER_SUMMARY,
    retention.maintain_raw_table_partitions: plans_sql.RETAINED_DATES,
    summary_jobs.rerun_summaries_after_correction: plans_sql.CORRECTED_PARTITIONS,
    erasure.erase_people_from_lake: plans_sql.ERASED_ROWS,
    lake.stage_record_counts: plans_sql.STAGE_COUNTS,
    delivery.deliver_stream_to_raw_zone: streaming_sql.DELIVERED_MESSAGES,
    delivery.quarantine_failed_records: streaming_sql.QUARANTINED_RECORDS,
    live_summaries.stream_decade_counts: streaming_sql.DECADE_COUNTS,
    live_summaries.stream_current_awards: streaming_sql.CURRENT_AWARDS,
    live_summaries.stream_first_time_laureates: streaming_sql.NEW_NAMES,
    redeliveries.stream_drop_redeliveries: streaming_sql.DISTINCT_MESSAGES,
    monitors.stream_key_throughput: streaming_sql.KEY_THROUGHPUT,
    monitors.stream_publish_bursts: streaming_sql.BURSTS,
    monitors.stream_error_rate: streaming_sql.ERROR_RATES,
    monitors.stream_new_fields: streaming_sql.NEW_FIELDS,
    raw_zone.raw_partition_inventory: reports_sql.PARTITION_INVENTORY,
    raw_zone.normalize_column_names: reports_sql.COLUMN_NAMES,
    raw_zone.raw_field_profile: reports_sql.FIELD_PROFILE,
    raw_zone.nested_field_paths: reports_sql.NESTED_PATHS,
    traffic.routing_key_audit: reports_sql.ROUTING_AUDIT,
    traffic.late_landing_report: reports_sql.LATE_LANDINGS,
    traffic.error_zone_report: reports_sql.ERROR_ZONE,
    quality.validate_source_files: reports_sql.FILE_CHECKS,
    quality.validate_laureate_rows: reports_sql.ROW_CHECKS,
    quality.repeated_award_records: reports_sql.REPEATED_AWARDS,
    quality.year_to_decade: reports_sql.YEAR_READINGS,
    awards.distinct_laureates_by_decade: reports_sql.DISTINCT_BY_DECADE,
    awards.female_share_by_decade: reports_sql.FEMALE_SHARE,
    awards.top_countries_per_category: reports_sql.TOP_COUNTRIES,
    awards.category_growth_by_decade: reports_sql.CATEGORY_GROWTH,
    awards.summary_subtotals: reports_sql.SUBTOTALS,
    awards.country_milestones: reports_sql.COUNTRY_MILESTONES,
    awards.repeat_laureates: reports_sql.REPEAT_WINNERS,
    awards.award_year_gaps: reports_sql.YEAR_GAPS,
    awards.cleaned_country_summary: reports_sql.CLEANED_COUNTRIES,
    identity.laureate_identity_groups: reports_sql.IDENTITY_GROUPS,
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_query_matches_sql(spark, request, tables, query):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, input_dir), CASES[query], input_dir)
