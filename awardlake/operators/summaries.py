"""The three published summaries: counts of award records by gender, by decade and by country.

All are plain grouped sums, so partial aggregation reduces a hot key to one row per task before the shuffle.
``weight`` names a count column to sum when the input is already aggregated.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlake.functions.text import is_non_empty
from awardlake.functions.years import decade
from awardlake.operators.groups import with_prefix_sums

TOTAL = "total_laureates"

# All fields used by the summaries.
FIELDS = ("year", "category", "sex", "birth_country")


def count_by(rows: DataFrame, *keys: str, weight: str | None = None) -> DataFrame:
    return rows.groupBy(*keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias(TOTAL)
    )


def count_by_decade_and_keys(
    rows: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Count by ``decade`` and ``keys``, pre-aggregating by year to avoid parsing the year on every row."""
    yearly_counts_df = count_by(rows, "year", *keys, weight=weight)
    return count_by(
        yearly_counts_df.withColumn("decade", decade("year")),
        "decade",
        *keys,
        weight=TOTAL
    )


def count_by_gender(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return count_by(rows, "year", "category", "sex", weight=weight)


def count_by_decade(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Count by decade and category. Non-numeric years are grouped under a null decade."""
    return count_by_decade_and_keys(rows, "category", weight=weight)


def count_by_country(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows without a birth country, such as organisations, are left out."""
    with_country_df = rows.filter(is_non_empty("birth_country"))
    return count_by(with_country_df, "birth_country", "category", weight=weight)


@dataclass(frozen=True)
class Summary:
    """A summary's table name, sort keys (partition column first) and aggregation function."""

    table: str
    keys: tuple[str, ...]
    count: Callable[..., DataFrame]

    @property
    def partition_column(self) -> str:
        return self.keys[0]


GENDER = Summary("laureates_by_gender", ("year", "category", "sex"), count_by_gender)
DECADE = Summary("laureates_by_decadal", ("decade", "category"), count_by_decade)
COUNTRY = Summary(
    "laureates_by_country", ("birth_country", "category"), count_by_country
)
SUMMARIES = (GENDER, DECADE, COUNTRY)


def compute_base_counts(rows: DataFrame) -> DataFrame:
    """Count by all ``FIELDS``. The three summaries can be rolled up from the result."""
    return count_by(rows, *FIELDS)


def union_summaries(summary_dfs: Mapping[Summary, DataFrame]) -> DataFrame:
    """Union the summaries into one DataFrame, aliasing each partition column as ``group_value``."""
    return reduce(
        DataFrame.unionByName,
        [
            rows.select(
                F.lit(summary.table).alias("table_name"),
                F.col(summary.partition_column).cast("string").alias("group_value"),
                "category",
                (F.col("sex") if "sex" in summary.keys else F.lit(None))
                .cast("string")
                .alias("sex"),
                TOTAL,
            )
            for summary, rows in summary_dfs.items()
        ],
    )


def with_position(summaries_df: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` within each summary, in published order: ascending, nulls first."""
    sort_columns = ["group_value", "category", "sex"]
    numbered_df = with_prefix_sums(
        summaries_df, ["table_name"], sort_columns, {"rows_before": F.lit(1)}
    )
    return numbered_df.select(
        "table_name", (F.col("rows_before") + 1).alias("position"), *sort_columns, TOTAL
    )
