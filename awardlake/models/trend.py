"""Estimate the per-decade change in the odds of a laureate being female, by category."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.functions.text import is_non_empty, normalize_sex
from awardlake.functions.years import year_number
from awardlake.operators.summaries import TOTAL, count_by
from awardlake.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 1900, 2025

_SCHEMA = "category STRING, row_count BIGINT, female_count BIGINT, intercept DOUBLE, slope DOUBLE"


def fit_female_trend(laureates: DataFrame) -> DataFrame:
    """Fit a logistic regression of being female on decades since 2000 for each category.

    The likelihood depends only on the yearly counts, so Spark aggregates each category to at most
    126 rows before fitting. The coefficients are null when year separates women from men
    (complete or quasi-complete separation), as no finite estimate exists.
    """
    raw_counts = count_by(
        laureates.where(is_non_empty("category")), "category", "year", "sex"
    )
    normalized_counts = raw_counts.withColumns(
        {"year": year_number("year"), "sex": normalize_sex()}
    )
    yearly_counts = normalized_counts.groupBy("category", "year").agg(
        F.sum(F.when(F.col("sex") == "female", F.col(TOTAL)).otherwise(0)).alias(
            "women"
        ),
        F.sum(F.when(F.col("sex") == "male", F.col(TOTAL)).otherwise(0)).alias("men"),
    )
    yearly_counts = yearly_counts.where(
        F.col("year").between(FIRST_YEAR, LAST_YEAR) & F.expr("women + men > 0")
    )

    def maximize_likelihood(x, female_counts, male_counts):
        """Estimate the coefficients using Newton's method with step halving."""
        design = np.column_stack([np.ones_like(x), x])

        def loss(weights):
            logits = design @ weights
            return female_counts @ np.logaddexp(
                0, -logits
            ) + male_counts @ np.logaddexp(0, logits)

        weights = np.array([np.log(female_counts.sum() / male_counts.sum()), 0.0])
        for _ in range(500):
            logits = design @ weights
            p_female = np.exp(-np.logaddexp(0, -logits))
            p_male = np.exp(-np.logaddexp(0, logits))
            hessian = (
                design.T * ((female_counts + male_counts) * p_female * p_male) @ design
            )
            step = np.linalg.lstsq(
                hessian,
                design.T @ (female_counts * p_male - male_counts * p_female),
                1e-18,
            )[0]
            while loss(weights + step) > loss(weights) * (1 + 1e-12):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-11:
                break
        return weights

    def fit_category(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("year")
        female_years = counts.year[counts.women > 0]
        male_years = counts.year[counts.men > 0]
        weights = [None, None]
        if (
            female_years.min() < male_years.max()
            and male_years.min() < female_years.max()
        ):
            weights = maximize_likelihood(
                (counts.year.to_numpy(float) - 2000) / 10,
                counts.women.to_numpy(float),
                counts.men.to_numpy(float),
            )
        female_count = counts.women.sum()
        row = [
            counts.category.iloc[0],
            female_count + counts.men.sum(),
            female_count,
            *weights,
        ]
        return pd.DataFrame([row])

    return yearly_counts.groupBy("category").applyInPandas(fit_category, _SCHEMA)


def female_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend in female share for each category in the ``laureates`` table."""
    return fit_female_trend(read_table(spark, data_dir, "laureates"))
