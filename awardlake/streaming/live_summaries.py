"""Summary and award tables updated incrementally from the stream, without waiting for a crawl.

Each ``live_`` function returns a ``LiveTable``; call ``run`` to process the backlog or run continuously.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.text import is_non_empty
from awardlake.functions.years import decade
from awardlake.operators import summaries, transform
from awardlake.operators.publishing import AWARD_KEYS
from awardlake.operators.records import filter_valid_records, with_fields
from awardlake.operators.summaries import COUNTRY, DECADE
from awardlake.sources import scratch
from awardlake.sources.tables import read_table, read_table_stream
from awardlake.streaming.live_table import LiveTable


def live_decade_counts(messages: DataFrame, path: str) -> LiveTable:
    """Build the decade summary from a message stream."""
    records = with_fields(
        filter_valid_records(messages, "payload"), "payload", ["year", "category"]
    )
    counts = summaries.count_by(
        records.withColumn("decade", decade("year")), *DECADE.keys
    )
    return LiveTable(counts, DECADE.keys, path)


def live_country_summary(requests: DataFrame, path: str) -> LiveTable:
    """Build the country summary from a stream of transform requests."""
    records = transform.decode_valid_records(
        transform.explode_request_records(requests)
    )
    return LiveTable(
        COUNTRY.count(with_fields(records, "payload", COUNTRY.keys)), COUNTRY.keys, path
    )


def live_awards(messages: DataFrame, path: str) -> LiveTable:
    """Track the ``latest`` version of each award, by sequence number rather than arrival order."""
    named_records = with_fields(
        filter_valid_records(messages, "payload"), "payload"
    ).filter(is_non_empty("full_name"))
    latest_version = F.max(F.struct("sequence_number", "sex", "birth_country")).alias(
        "latest"
    )
    return LiveTable(
        named_records.groupBy(*AWARD_KEYS).agg(latest_version), AWARD_KEYS, path
    )


def live_new_names(messages: DataFrame, laureates: DataFrame, path: str) -> LiveTable:
    """Track the ``first`` message for each name that is not in ``laureates``.

    The anti join runs after aggregation, when names are unique on both sides, so a placeholder name
    on a third of the rows cannot skew it. ``laureates`` is materialized once, not reread for every batch.
    """
    records = with_fields(
        filter_valid_records(messages, "payload"), "payload", AWARD_KEYS
    )
    first_message = F.min(F.struct("sequence_number", "year", "category")).alias(
        "first"
    )
    names = (
        records.filter(is_non_empty("full_name"))
        .groupBy("full_name")
        .agg(first_message)
    )
    known_names = scratch.materialize(
        laureates.select("full_name").distinct(), "known-names"
    )
    return LiveTable(
        names, ["full_name"], path, lambda df: df.join(known_names, "full_name", "anti")
    )


def stream_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per decade and category by streaming ``stream_messages``."""
    messages = read_table_stream(spark, data_dir, "stream_messages")
    return live_decade_counts(
        messages, scratch.new_scratch_path(spark, "decades")
    ).run()


def stream_current_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per award in ``stream_messages``; a resent record replaces the earlier one."""
    messages = read_table_stream(spark, data_dir, "stream_messages")
    awards = live_awards(messages, scratch.new_scratch_path(spark, "awards")).run()
    return awards.select(
        *AWARD_KEYS, "latest.sex", "latest.birth_country", "latest.sequence_number"
    )


def stream_first_time_laureates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in ``stream_messages`` that are not in ``laureates``."""
    messages = read_table_stream(spark, data_dir, "stream_messages")
    laureates = read_table(spark, data_dir, "laureates")
    names = live_new_names(
        messages, laureates, scratch.new_scratch_path(spark, "names")
    ).run()
    return names.select("full_name", "first.*")
