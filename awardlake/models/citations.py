"""Predict missing categories from citation text."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from awardlake.functions.text import is_non_empty
from awardlake.sources import scratch
from awardlake.sources.tables import read_table
from awardlake.sources.zones import DATE_COLUMN

log = logging.getLogger(__name__)

_SMOOTHING = 0.1
_HELD_OUT_DATES = 7


def _word_presence_features() -> Column:
    """Extract distinct words. Term frequencies would let one long citation dominate a category."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower("motivation"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def predict(training_df: DataFrame, citations: DataFrame) -> DataFrame:
    """Train naive Bayes on ``motivation`` and ``category``, and add its predictions to ``citations``.

    The model is a table of word counts per category, so it scales to any number of words and
    categories. A citation is scored only against categories that share a word with it, and falls
    back to the most frequent category if there are none.
    """
    # Append a null sentinel word to count the citations in each category.
    occurrences = training_df.select(
        "category",
        F.explode(F.array_append(_word_presence_features(), None)).alias("word"),
    )
    word_counts = scratch.materialize(
        occurrences.groupBy("category", "word").count(), "word-counts"
    )
    category_totals = word_counts.groupBy("category").agg(
        F.sum(F.when(F.isnull("word"), F.col("count"))).alias("citations"),
        F.sum(F.when(F.isnotnull("word"), F.col("count")).otherwise(0)).alias("words"),
    )
    category_totals = scratch.materialize_lookup_table(category_totals, "categories")
    vocabulary_size = word_counts.agg(F.count_distinct("word")).first()[0]
    majority_class = category_totals.agg(
        F.max(F.struct("citations", "category")).category,
        F.max("citations") / F.sum("citations"),
    ).first()

    texts = citations.select(
        F.sha2("motivation", 256).alias("text"),
        _word_presence_features().alias("listed"),
    ).distinct()
    tokens = texts.select(
        "text", F.size("listed").alias("length"), F.explode("listed").alias("word")
    )
    evidence = tokens.join(
        scratch.materialize_lookup_table(word_counts, "model"), "word"
    ).groupBy("text", "length", "category")
    evidence = evidence.agg(
        F.sum(F.log1p(F.col("count") / _SMOOTHING)).alias("evidence")
    )
    score = (
        F.log("citations")
        + F.col("evidence")
        - F.col("length") * F.log(F.col("words") + _SMOOTHING * vocabulary_size)
    )
    scores = evidence.join(category_totals, "category").withColumn("score", score)
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("text")))
    top_predictions = (
        scores.withColumn("odds", odds)
        .groupBy("text")
        .agg(
            F.max(F.struct("score", "category")).category.alias("best"),
            (1 / F.sum("odds")).alias("share"),
        )
    )
    return citations.join(
        top_predictions, F.sha2("motivation", 256) == F.col("text"), "left"
    ).select(
        *citations.columns,
        F.coalesce("best", F.lit(majority_class[0])).alias("predicted_category"),
        F.coalesce("share", F.lit(majority_class[1])).alias("confidence"),
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows that are predicted correctly."""
    is_correct = F.col("predicted_category") == F.col("category")
    return predictions.agg(F.avg(is_correct.cast("double"))).first()[0]


def suggest_categories(laureates: DataFrame) -> DataFrame:
    """Predict categories for unlabelled citations and for the latest week, which is held out for evaluation."""
    latest_dates = (
        laureates.select(DATE_COLUMN)
        .distinct()
        .orderBy(F.desc(DATE_COLUMN))
        .limit(_HELD_OUT_DATES)
    )
    is_held_out = F.col(DATE_COLUMN) >= F.lit(
        latest_dates.agg(F.min(DATE_COLUMN)).first()[0]
    )
    citations = laureates.filter(is_non_empty("motivation")).withColumn(
        "category", F.nullif("category", F.lit(""))
    )
    is_labelled = F.col("category").isNotNull()

    inference_df = (
        citations.filter(~is_labelled | is_held_out)
        .select("motivation", "category")
        .distinct()
    )
    predictions = scratch.materialize(
        predict(citations.filter(is_labelled & ~is_held_out), inference_df),
        "predictions",
    )
    log.info("Accuracy on the newest week: %s", accuracy(predictions))
    return predictions


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for the ``laureates`` table, holding out the latest week for evaluation."""
    return suggest_categories(read_table(spark, data_dir, "laureates"))
