"""Timestamp arithmetic that does not depend on the session time zone.

The lake stores timestamps as ``TIMESTAMP_NTZ`` in UTC. Spark's formatting and truncation functions
would convert them through the session time zone, so these helpers use only casts and intervals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> Column:
    """Return the UTC time at which the query or micro-batch started."""
    return F.expr(f"{_EPOCH} + unix_micros(current_timestamp()) * {_MICROSECOND}")


def as_utc(timestamp: str) -> Column:
    """Convert a ``TIMESTAMP`` column to ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(f"{_EPOCH} + unix_micros({timestamp}) * {_MICROSECOND}")


def utc_date(timestamp: str) -> Column:
    """Return the date as ``yyyy-MM-dd``, the format used for processing-date partitions."""
    return F.col(timestamp).cast("date").cast("string")


def date_range_aggregates(date_column: str) -> list[Column]:
    """Return the ``first_date`` and ``last_date`` aggregates of a ``yyyy-MM-dd`` string column.

    Casting to date allows a hash aggregation; aggregating strings would make Spark sort every row.
    """
    date = F.col(date_column).cast("date")
    return [
        F.min(date).cast("string").alias("first_date"),
        F.max(date).cast("string").alias("last_date"),
    ]


def truncate_to_minute(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its minute."""
    return F.expr(
        f"{timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}))"
    )


def millis_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down even when negative."""
    micros = f"(({end} - {start}) DIV {_MICROSECOND})"
    return F.expr(f"({micros} - pmod({micros}, 1000)) DIV 1000")
