"""Test the models against holdout data and their optimality conditions."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from awardlake.models import citations, clusters, forecast, trend
from tests import support
from tests.support import at, make_laureate, table_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_predicts_once_per_unlabeled_or_holdout_citation(spark, folder):
    rows = table_rows(folder, "laureates")
    holdout_dates = sorted({row["processing_date"] for row in rows})[-7:]
    citation_rows = [row for row in rows if row["motivation"]]
    rows_to_score = [
        row
        for row in citation_rows
        if not row["category"] or row["processing_date"] in holdout_dates
    ]
    training_labels = {
        row["category"]
        for row in citation_rows
        if row["processing_date"] not in holdout_dates
    }

    actual = citations.predict_missing_category(spark, folder).collect()
    expected_pairs = {
        (row["motivation"], row["category"] or None) for row in rows_to_score
    }
    assert Counter(row[:2] for row in actual) == Counter(expected_pairs)
    assert all(
        row.predicted_category in training_labels and 0 <= row.confidence <= 1
        for row in actual
    )


def test_holdout_accuracy_meets_threshold(spark, data_dir):
    assert (
        citations.accuracy(citations.predict_missing_category(spark, data_dir)) >= 0.5
    )


def test_holdout_week_is_excluded_from_training(spark):
    def make_citation(day, category):
        return make_laureate(
            processing_date=f"2025-03-0{day}",
            category=category,
            motivation=f"for {category}",
        )

    holdout_rows = [make_citation(day, "Secret") for day in range(2, 9)]
    for training_rows, expected in [([make_citation(1, "Known")], "Known"), ([], None)]:
        df = support.make_df(spark, "laureates", training_rows + holdout_rows)
        assert [
            row.predicted_category for row in citations.suggest_categories(df).collect()
        ] == [expected]


def test_trend_fit_has_zero_log_likelihood_gradient(spark):
    rng = np.random.default_rng(1)
    years = rng.integers(1900, 2026, 3000)
    female_mask = rng.random(3000) < 1 / (1 + np.exp(1 - 0.3 * (years - 2000) / 10))
    rows = [
        make_laureate(
            category="Fit", year=f" {year}.5", sex=" FEMALE" if is_female else "male"
        )
        for year, is_female in zip(years, female_mask)
    ]
    rows += [
        make_laureate(category="Fit", year=year, sex=sex)
        for year, sex in [("1899", "Male"), ("1950", "F")]
    ]
    rows += [
        make_laureate(category="Split", year="1950", sex=sex)
        for sex in ("Male", "Female")
    ]
    rows += [
        make_laureate(category=category, year="1940", sex="Male")
        for category in ("Split", "Men", "", None)
    ]

    fits_df = trend.fit_female_trend(support.make_df(spark, "laureates", rows))
    actual = {row[0]: row[1:] for row in fits_df.collect()}
    row_count, female_count, intercept, slope = actual.pop("Fit")
    assert (row_count, female_count) == (3000, female_mask.sum())
    decades = (years - 2000) / 10
    residuals = female_mask - 1 / (1 + np.exp(-intercept - slope * decades))
    assert [residuals.sum(), residuals @ decades] == pytest.approx([0, 0], abs=1e-6)
    assert actual == {"Split": (3, 1, None, None), "Men": (1, 0, None, None)}


def test_trend_fit_uses_all_eligible_rows(spark, folder):
    groups = defaultdict(list)
    for row in table_rows(folder, "laureates"):
        year_match = re.fullmatch(
            r"\s*([+-]?\d+)(\.\d*)?\s*", row["year"] or "", re.ASCII
        )
        sex = (row["sex"] or "").strip(" ").lower()
        if (
            row["category"]
            and sex in ("female", "male")
            and year_match
            and 1900 <= int(year_match[1]) <= 2025
        ):
            groups[row["category"]].append(
                ((int(year_match[1]) - 2000) / 10, sex == "female")
            )

    actual = trend.female_share_trend(spark, folder).collect()
    assert sorted(row.category for row in actual) == sorted(groups)
    for row in actual:
        decades, female_mask = map(np.array, zip(*groups[row.category]))
        assert (row.row_count, row.female_count) == (
            len(female_mask),
            female_mask.sum(),
        )
        pairwise_diffs = np.subtract.outer(decades[female_mask], decades[~female_mask])
        if (pairwise_diffs > 0).any() and (pairwise_diffs < 0).any():
            residuals = female_mask - 1 / (
                1 + np.exp(-row.intercept - row.slope * decades)
            )
            assert [residuals.sum(), residuals @ decades] == pytest.approx(
                [0, 0], abs=1e-6
            )
        else:
            assert (row.intercept, row.slope) == (None, None)


def test_assigns_each_country_to_nearest_centroid(spark, folder):
    counts = defaultdict(Counter)
    for row in table_rows(folder, "laureates"):
        if row["birth_country"] and row["category"]:
            counts[row["birth_country"]][row["category"]] += 1
    categories = sorted(
        {
            category
            for category_counts in counts.values()
            for category in category_counts
        }
    )
    profiles = {
        country: np.array([category_counts[category] for category in categories])
        / category_counts.total()
        for country, category_counts in counts.items()
        if category_counts.total() >= 10
    }

    actual = sorted(clusters.cluster_countries(spark, folder).collect())
    assert [row[:2] for row in actual] == [
        (country, counts[country].total()) for country in sorted(profiles)
    ]
    cluster_ids = list(dict.fromkeys(row.cluster_id for row in actual))
    assert cluster_ids == list(
        range(min(4, len({tuple(profile) for profile in profiles.values()})))
    )
    centroids = [
        np.mean([profiles[row[0]] for row in actual if row.cluster_id == n], axis=0)
        for n in cluster_ids
    ]
    for row in actual:
        distances = [
            np.linalg.norm(profiles[row.birth_country] - centroid)
            for centroid in centroids
        ]
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-9)
        assert row.distance <= min(distances) + 1e-6


@pytest.mark.parametrize(
    ("mixes", "expected"), [("aaa", [0, 0, 0]), ("aba", [0, 1, 0])]
)
def test_identical_profiles_reduce_cluster_count(spark, mixes, expected):
    rows = [
        make_laureate(birth_country=str(index), category=category)
        for index, category in enumerate(mixes)
    ] * 10
    actual = sorted(
        clusters.cluster_by_categories(
            support.make_df(spark, "laureates", rows)
        ).collect()
    )
    assert [row.cluster_id for row in actual] == expected


def test_forecast_error_is_within_tolerance_on_holdout_week(spark, data_dir):
    forecast_rows = forecast.forecast_daily_messages(spark, data_dir).collect()
    total_abs_error = sum(
        abs(row.forecast_messages - row.actual_messages) for row in forecast_rows
    )
    assert len(forecast_rows) == 7
    assert total_abs_error <= 0.25 * sum(row.actual_messages for row in forecast_rows)


def test_forecast_ignores_bulk_loads_redeliveries_and_holdout_week(spark):
    def run_backtest(volumes):
        monday = at("2025-03-03")
        days = [
            monday + timedelta(day)
            for day, volume in enumerate(volumes)
            for _ in range(volume)
        ]
        messages = [
            (sequence_number, "key", day, "")
            for sequence_number, day in enumerate(days)
        ]
        result_df = forecast.backtest_last_week(
            support.make_df(spark, "stream_messages", messages + messages[:30])
        )
        return [row[1:] for row in sorted(result_df.collect())]

    weekly_pattern = [9, 8, 9, 7, 9, 0, 2]
    history = weekly_pattern * 5
    history[16] = 500
    assert run_backtest(history + [3, 0, 0, 0, 0, 0, 1]) == list(
        zip([3, 0, 0, 0, 0, 0, 1], weekly_pattern)
    )
    assert run_backtest([4]) == [(0, 0)] * 6 + [(4, 0)]
    assert run_backtest([]) == []


def test_forecast_uses_more_than_five_weeks_of_history(spark):
    start = at("2025-01-06").date()
    daily_counts = [
        (start + timedelta(day), 700 if day < 70 else 100) for day in range(105)
    ]
    daily_counts = [
        (day, count if day.weekday() == 0 else 100) for day, count in daily_counts
    ]
    history_df = spark.createDataFrame(daily_counts, "day DATE, messages BIGINT")
    full_history_forecast = (
        forecast.forecast_week(history_df, start + timedelta(91)).orderBy("day").first()
    )
    recent_forecast_df = forecast.forecast_week(
        history_df.filter(history_df.day >= start + timedelta(56)),
        start + timedelta(91),
    )
    assert (
        full_history_forecast.forecast_messages,
        recent_forecast_df.orderBy("day").first().forecast_messages,
    ) == (700, 100)


def test_models_support_high_cardinality_categories(spark):
    rows = [
        make_laureate(
            category=f"c{i}", motivation=f"for word{i}", birth_country=f"land{i % 5}"
        )
        for i in range(2001)
    ]
    laureates_df = support.make_df(spark, "laureates", rows)
    predictions_df = citations.predict(
        laureates_df, laureates_df.select("motivation", "category").limit(20)
    )
    assert citations.accuracy(predictions_df) == 1
    assert {
        row.cluster_id for row in clusters.cluster_by_categories(laureates_df).collect()
    } == {0, 1, 2, 3}
