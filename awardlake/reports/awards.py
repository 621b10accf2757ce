"""Award analytics by laureate, category, country and year.

Each report aggregates first, so window functions and string normalisation run on grouped rows
rather than on every row of a hot key.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlake.functions.text import is_non_empty, lower_case, normalize_sex
from awardlake.functions.years import decade, decade_start, year_number
from awardlake.operators.summaries import (
    TOTAL,
    count_by,
    count_by_country,
    count_by_decade_and_keys,
)
from awardlake.sources.tables import read_table

# Captures a trailing parenthesised suffix, which holds the present-day country of a former state.
_CURRENT_COUNTRY_PATTERN = r"(?s)\A.*\(([^()]*)\)\z"


def _sum_total_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(TOTAL)).otherwise(0))


def _with_numeric_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", year_number("year")).filter("year IS NOT NULL")


def distinct_by_decade(laureates: DataFrame) -> DataFrame:
    """Return the decade summary with distinct award and people counts, which ignore duplicates."""
    award_key = F.when(is_non_empty("full_name"), F.struct("year", "full_name"))
    return laureates.groupBy(decade("year").alias("decade"), "category").agg(
        F.count("*").alias(TOTAL),
        F.count_distinct(award_key).alias("distinct_awards"),
        F.count_distinct("laureate_id").alias("distinct_people"),
    )


def female_share(laureates: DataFrame) -> DataFrame:
    """Pivot counts by sex per decade and category, and add the ratio female / (female + male)."""
    sex = normalize_sex()
    counts = (
        count_by_decade_and_keys(laureates, "category", "sex")
        .groupBy("decade", "category")
        .agg(
            _sum_total_if(sex == "female").alias("female_count"),
            _sum_total_if(sex == "male").alias("male_count"),
            _sum_total_if(sex == "").alias("unstated_count"),
            _sum_total_if(~sex.isin("female", "male", "")).alias("other_count"),
        )
    )
    return counts.withColumn(
        "female_share", F.expr("try_divide(female_count, female_count + male_count)")
    )


def top_countries(laureates: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return the top birth countries per category by record count. Ties share a rank."""
    category_window = Window.partitionBy("category")
    ranked = count_by_country(laureates).select(
        "category",
        "birth_country",
        TOTAL,
        F.rank().over(category_window.orderBy(F.desc(TOTAL))).alias("country_rank"),
        (F.col(TOTAL) / F.sum(TOTAL).over(category_window)).alias("share"),
    )
    return ranked.filter(F.col("country_rank") <= max_rank)


def category_growth(laureates: DataFrame) -> DataFrame:
    """Compute each category's decade-over-decade change, running total and share of the decade."""
    year_counts = count_by(laureates, "category", "year").withColumn(
        "decade_start", decade_start("year")
    )
    decade_counts = count_by(year_counts, "category", "decade_start", weight=TOTAL)
    category_window = Window.partitionBy("category").orderBy("decade_start")
    previous_total = F.coalesce(
        F.sum(TOTAL).over(category_window.rangeBetween(-10, -10)), F.lit(0)
    )
    return decade_counts.filter("decade_start IS NOT NULL").withColumns(
        {
            "change": F.col(TOTAL) - previous_total,
            "running_total": F.sum(TOTAL).over(category_window),
            "decade_share": F.col(TOTAL)
            / F.sum(TOTAL).over(Window.partitionBy("decade_start")),
        }
    )


def subtotals(laureates: DataFrame) -> DataFrame:
    """Cube the counts by decade, category and country; ``grouped_by`` identifies the grouping set."""
    keys = ["decade", "category", "birth_country"]
    grouping_set = F.concat_ws(
        ",", *[F.when(F.grouping(key) == 0, key) for key in keys]
    )
    cube = (
        count_by_decade_and_keys(laureates, *keys[1:])
        .cube(*keys)
        .agg(F.sum(TOTAL).alias(TOTAL), grouping_set.alias("subset"))
    )
    grouped_by = F.when(F.col("subset") == "", "total").otherwise(F.col("subset"))
    return cube.select(grouped_by.alias("grouped_by"), *keys, TOTAL)


def milestones(laureates: DataFrame) -> DataFrame:
    """Per birth country: its first and last award, its first woman's year and its categories."""
    name = F.when(is_non_empty("full_name"), F.col("full_name"))
    with_country = laureates.filter(is_non_empty("birth_country"))
    grouped = with_country.groupBy("birth_country", "year", "category", "sex").agg(
        F.min(name).alias("name")
    )
    sort_key = F.struct("year", F.isnull("name"), "name")
    return (
        _with_numeric_year(grouped)
        .groupBy("birth_country")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("name", sort_key).alias("first_laureate"),
            F.min(F.when(normalize_sex() == "female", F.col("year"))).alias(
                "first_female_year"
            ),
            F.count_distinct(F.when(is_non_empty("category"), F.col("category"))).alias(
                "category_count"
            ),
        )
    )


def repeat_winners(laureates: DataFrame) -> DataFrame:
    """Return laureates with at least two wins, where a win is a distinct (year, category) pair."""
    valid_rows = _with_numeric_year(
        laureates.filter(F.isnotnull("laureate_id") & is_non_empty("category"))
    )
    wins = valid_rows.select("laureate_id", "year", "category").distinct()
    laureate_window = Window.partitionBy("laureate_id").orderBy("year")
    win_intervals = wins.withColumn(
        "wait", F.col("year").cast("bigint") - F.lag("year").over(laureate_window)
    )
    laureate_stats = win_intervals.groupBy("laureate_id").agg(
        F.count("*").alias("win_count"),
        F.count_distinct("category").alias("category_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("wait").alias("longest_wait"),
    )
    return laureate_stats.filter("win_count > 1")


def year_gaps(laureates: DataFrame) -> DataFrame:
    """Find the ranges of missing years between consecutive award years in each category."""
    raw_year_counts = count_by(
        laureates.filter(is_non_empty("category")), "category", "year"
    )
    years = _with_numeric_year(raw_year_counts).select(
        "category", F.col("year").cast("bigint")
    )
    next_year = F.lead("year").over(Window.partitionBy("category").orderBy("year"))
    return (
        years.withColumn("following", next_year)
        .filter("following - year > 1")
        .selectExpr(
            "category",
            "CAST(year + 1 AS INT) AS gap_start",
            "CAST(following - 1 AS INT) AS gap_end",
            "following - year - 1 AS missing_years",
        )
    )


def cleaned_countries(laureates: DataFrame) -> DataFrame:
    """Return the country summary with names normalised and former states mapped to present-day countries."""
    current_country = F.regexp_replace(
        F.trim("birth_country"), _CURRENT_COUNTRY_PATTERN, "$1"
    )
    normalized = count_by_country(laureates).withColumn(
        "country", lower_case(F.trim(current_country))
    )
    country_counts = normalized.groupBy("country", "category").agg(
        F.sum(TOTAL).alias(TOTAL), F.count("*").alias("spellings")
    )
    return country_counts.filter(is_non_empty("country"))


def distinct_laureates_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct awards and distinct people in ``laureates`` per decade and category."""
    return distinct_by_decade(read_table(spark, data_dir, "laureates"))


def female_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by sex and the female share of ``laureates`` per decade and category."""
    return female_share(read_table(spark, data_dir, "laureates"))


def top_countries_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten birth countries per category in ``laureates``."""
    return top_countries(read_table(spark, data_dir, "laureates"))


def category_growth_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade-over-decade growth of each category in ``laureates``."""
    return category_growth(read_table(spark, data_dir, "laureates"))


def summary_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subtotals of ``laureates`` in one table, for dashboards."""
    return subtotals(read_table(spark, data_dir, "laureates"))


def country_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firsts of each birth country in ``laureates``."""
    return milestones(read_table(spark, data_dir, "laureates"))


def repeat_laureates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people in ``laureates`` who won more than once, ignoring duplicate records."""
    return repeat_winners(read_table(spark, data_dir, "laureates"))


def award_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in award years for each category in ``laureates``."""
    return year_gaps(read_table(spark, data_dir, "laureates"))


def cleaned_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records in ``laureates`` per present-day country and category."""
    return cleaned_countries(read_table(spark, data_dir, "laureates"))
