"""Approximate reports that use sketches and sampling where an exact result would shuffle every row."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlake.functions.text import is_non_empty
from awardlake.functions.times import utc_date
from awardlake.operators.summaries import TOTAL
from awardlake.reports.traffic import arrival_delays
from awardlake.sources import scratch
from awardlake.sources.tables import read_table
from awardlake.sources.upsert_table import UpsertTable
from awardlake.sources.zones import DATE_COLUMN

# 2^14 registers give about 0.8% standard error and use at most 16 KB.
_HLL_LG_CONFIG_K = 14
# Bounds the count error at 3.5 / 16,384 of the total rows, regardless of row order.
_MAX_TRACKED_NAMES = 16_384
_TASKS_PER_MERGE = 512


def _people_sketch() -> Column:
    return F.hll_sketch_agg("laureate_id", _HLL_LG_CONFIG_K)


def estimate_people_per_country(laureates: DataFrame) -> DataFrame:
    """Return the country summary with an approximate distinct count of people in each group."""
    return (
        laureates.filter(is_non_empty("birth_country"))
        .groupBy("birth_country", "category")
        .agg(
            F.count("*").alias(TOTAL),
            F.hll_sketch_estimate(_people_sketch()).alias("approx_people"),
        )
    )


class DailyPeopleSketches:
    """Stores one HyperLogLog sketch per date to estimate distinct people over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            f"{DATE_COLUMN} STRING, row_count BIGINT, people BINARY"
        )
        self.sketches = UpsertTable(spark, path, schema, [DATE_COLUMN])

    def add(self, laureates: DataFrame) -> None:
        """Upsert a sketch for each date in ``laureates``, replacing any existing sketch for that date."""
        daily_sketches = laureates.groupBy(DATE_COLUMN).agg(
            F.count("*").alias("row_count"), _people_sketch().alias("people")
        )
        self.sketches.upsert(daily_sketches, {})

    def estimates(self) -> DataFrame:
        """Estimate distinct people per day, per trailing week and to date.

        The window is unpartitioned, but it only processes one row per day.
        """
        date_window = Window.orderBy(F.unix_date(F.col(DATE_COLUMN).cast("date")))
        sketch_union = F.hll_union_agg("people")
        return self.sketches.read().select(
            DATE_COLUMN,
            "row_count",
            F.hll_sketch_estimate("people").alias("people_day"),
            F.hll_sketch_estimate(
                sketch_union.over(date_window.rangeBetween(-6, 0))
            ).alias("people_week"),
            F.hll_sketch_estimate(sketch_union.over(date_window)).alias(
                "people_to_date"
            ),
        )


def delay_percentiles(requests: DataFrame) -> DataFrame:
    """Compute approximate percentiles of arrival-to-transform latency per processing date."""
    daily_stats = (
        arrival_delays(requests)
        .filter("delay_ms IS NOT NULL")
        .groupBy(DATE_COLUMN)
        .agg(
            F.count("*").alias("record_count"),
            F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], 10_000).alias(
                "percentiles"
            ),
            F.max("delay_ms").alias("max_ms"),
        )
    )
    percentiles = [
        F.col("percentiles")[index].alias(name)
        for index, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
    ]
    return daily_stats.select(
        utc_date(DATE_COLUMN).alias(DATE_COLUMN), "record_count", *percentiles, "max_ms"
    )


def frequent_names(laureates: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the names estimated to appear in at least ``min_share`` of the rows that have a name.

    Each task builds a frequent-items sketch. The sketches are merged in two stages so that no
    single task has to receive all of them.
    """
    named_rows = laureates.filter(is_non_empty("full_name")).select(
        "full_name",
        F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}").alias("merge_group"),
    )
    partial_sketches = named_rows.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(full_name, {_MAX_TRACKED_NAMES})").alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Group by a constant: a global aggregate would make even an empty task emit a sketch, which fails.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_NAMES})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
    name_counts = merged_sketch.select(
        top_k.alias("full_name", "approx_rows"), "total_rows"
    )
    return name_counts.filter(F.col("approx_rows") >= F.col("total_rows") * min_share)


def estimate_country_counts(
    laureates: DataFrame, scale_factor: int = 10, seed: int = 1
) -> DataFrame:
    """Records per birth country, scaled up from a random sample, with a standard error."""
    sample = laureates.filter(is_non_empty("birth_country")).sample(
        fraction=1 / scale_factor, seed=seed
    )
    counts = sample.groupBy("birth_country").agg(F.count("*").alias("sampled_rows"))
    return counts.withColumns(
        {
            "estimated_laureates": F.col("sampled_rows") * scale_factor,
            "standard_error": F.sqrt(
                F.col("sampled_rows") * scale_factor * (scale_factor - 1)
            ),
        }
    )


def approx_distinct_laureates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people in ``laureates`` per birth country and category."""
    return estimate_people_per_country(read_table(spark, data_dir, "laureates"))


def approx_laureates_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people in ``laureates`` per day, per week and to date from stored daily sketches."""
    sketch_store = DailyPeopleSketches(
        spark, scratch.new_scratch_path(spark, "daily-people")
    )
    sketch_store.add(read_table(spark, data_dir, "laureates"))
    return sketch_store.estimates()


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for ``transform_requests``, to help tune the 60-second buffer."""
    return delay_percentiles(read_table(spark, data_dir, "transform_requests"))


def approx_frequent_laureates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent names in ``laureates``, including all in at least 0.2% of rows and none below 0.1%."""
    return frequent_names(read_table(spark, data_dir, "laureates"))


def sampled_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record counts per country from a 10% sample of ``laureates``."""
    return estimate_country_counts(read_table(spark, data_dir, "laureates"))
