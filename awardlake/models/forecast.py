"""Forecast a week of daily stream volume for capacity planning."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlake.sources import scratch
from awardlake.sources.tables import read_table

# Exponential decay of weights per week of age, floored at about a millionth of the latest week's weight.
_WEEKLY_DECAY = 0.85


def daily_volume(messages: DataFrame) -> DataFrame:
    """Count distinct messages per arrival ``day``."""
    day = F.col("arrived_at").cast("date").alias("day")
    return messages.groupBy(day).agg(
        F.count_distinct("sequence_number").alias("messages")
    )


def forecast_week(volume: DataFrame, first_day: datetime.date) -> DataFrame:
    """Compute ``forecast_messages`` for the seven days starting at ``first_day``, using only earlier data.

    Each forecast is the median of the same weekday in all earlier weeks, adjusted for the median
    week-on-week growth. Both medians are robust to one-off bulk loads and are weighted towards
    recent weeks. A weekday with no history falls back to the median of all days.
    """
    spark = volume.sparkSession
    start = F.lit(first_day)
    history = volume.filter(F.col("day") < start)
    # Fill days without messages with 0, but exclude days before the stream began.
    calendar = history.agg(F.sequence(F.min("day"), F.date_sub(start, 1)).alias("days"))
    daily_df = (
        calendar.select(F.explode("days").alias("day"))
        .join(history, "day", "left")
        .fillna(0, "messages")
    )
    daily_df = daily_df.withColumns(
        {"weekday": F.weekday("day"), "weeks": F.ceil(F.datediff(start, "day") / 7)}
    )

    def weighted_median(column: str) -> Column:
        return F.percentile(
            column,
            0.5,
            F.ceil(1e6 * F.pow(_WEEKLY_DECAY, F.least("weeks", F.lit(1000)))),
        )

    previous_week = F.lag("messages").over(Window.partitionBy("weekday").orderBy("day"))
    ratios = daily_df.withColumn("ratio", F.try_divide("messages", previous_week))
    growth = F.coalesce(ratios.agg(weighted_median("ratio")).scalar(), F.lit(1.0))
    daily_df = daily_df.withColumn(
        "carried", F.col("messages") * F.pow(growth, "weeks")
    )
    weekday_medians = daily_df.groupBy("weekday").agg(
        weighted_median("carried").alias("typical")
    )

    horizon = spark.range(7, numPartitions=1).select(
        F.date_add(start, F.col("id").cast("int")).alias("day")
    )
    forecast = F.coalesce(
        "typical", daily_df.agg(weighted_median("messages")).scalar(), F.lit(0.0)
    )
    return (
        horizon.withColumn("weekday", F.weekday("day"))
        .join(weekday_medians, "weekday", "left")
        .select("day", forecast.alias("forecast_messages"))
    )


def backtest_last_week(messages: DataFrame) -> DataFrame:
    """Hold out the last seven days and return their forecast and actual message counts."""
    volume = scratch.materialize(daily_volume(messages), "daily-volume")
    last_day = volume.agg(F.max("day")).first()[0]
    first_day = (last_day or datetime.date.today()) - datetime.timedelta(6)
    forecast_df = forecast_week(volume, first_day).filter(F.lit(last_day is not None))
    return forecast_df.join(volume, "day", "left").select(
        F.col("day").cast("string").alias("arrival_date"),
        F.coalesce("messages", F.lit(0)).alias("actual_messages"),
        "forecast_messages",
    )


def forecast_daily_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last week of the ``stream_messages`` table."""
    return backtest_last_week(read_table(spark, data_dir, "stream_messages"))
