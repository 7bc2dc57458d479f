import random
from statistics import fmean, pstdev

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridtide.errors import DataQualityError
from gridtide.functions.times import time_literal
from gridtide.operators.features import (
    count_leaks,
    feature_table,
    features_at,
    with_features,
)
from gridtide.operators.periods import RelativeTimeRange
from gridtide.plans import quality
from gridtide.plans.feature_store import (
    FEATURE_TABLE,
    append_features,
    build_features,
    publish_newest_features,
)
from gridtide.schema import FEATURES
from gridtide.sinks.releases import OutputFolder
from tests.builders import at, hourly_table, collect_sorted_rows
from tests.comparison import assert_same_rows


def compute_expected_features(totals: dict, as_of_hour: float) -> tuple:
    recent_totals = [
        total for hour, total in totals.items() if as_of_hour - 23 <= hour <= as_of_hour
    ]
    baseline_mean = fmean(
        [
            total
            for hour, total in totals.items()
            if as_of_hour - 168 <= hour <= as_of_hour - 24
        ]
        or [0]
    )
    mean = fmean(recent_totals)
    growth = (mean - baseline_mean) / baseline_mean if baseline_mean else 0
    return (
        mean,
        growth,
        sum(map(bool, recent_totals)),
        max(recent_totals) / mean if mean else 0,
        pstdev(recent_totals),
        0.5 if mean else 0,
    )


@pytest.fixture(scope="module")
def hard_cells():
    """Per-cell time series that cause floating-point precision loss in naive running sums."""
    rng = random.Random(5)

    def make_noisy_series(level: float, spread: float) -> dict:
        return {
            hour: level + spread * rng.random()
            for hour in range(260)
            if rng.random() > 0.1
        }

    return {
        1: make_noisy_series(10, 90) | {30.5: 7.0, 200.25: 9.0},
        2: make_noisy_series(0.001, 0.01) | {3: 1e19, 9: 3e17},
        3: make_noisy_series(1e9, 1),
        4: make_noisy_series(0.1, 0),
        5: make_noisy_series(50, 5) | dict.fromkeys(range(40, 260), 0.0),
        6: make_noisy_series(3, 3) | {1: 1e200},
        7: {0: 5.0, 24: 6.0, 168: 7.0, 169: 8.0, 400: 9.0},
    }


def test_features_are_numerically_stable(spark, hard_cells):
    actual = collect_sorted_rows(feature_table(hourly_table(spark, hard_cells)))
    keys = sorted(
        (cell, hour) for cell, totals in hard_cells.items() for hour in totals
    )
    for row, (cell, hour) in zip(actual, keys, strict=True):
        assert row[2:] == pytest.approx(
            compute_expected_features(hard_cells[cell], hour), rel=1e-9, abs=1e-14
        ), (cell, hour)


def test_point_in_time_features_match_full_table(spark):
    hourly_df = hourly_table(
        spark,
        {cell: [float(hour * cell % 17) for hour in range(200)] for cell in range(4)},
    )
    as_of = time_literal(at(180))
    expected_df = (
        with_features(hourly_df)
        .filter(F.col("ts") == as_of)
        .select("grid_id", *FEATURES)
    )
    assert_same_rows(
        features_at(hourly_df, as_of).select("grid_id", *FEATURES).toArrow(),
        expected_df.toArrow(),
    )


def test_feature_windows_are_configurable(spark):
    features_df = feature_table(
        hourly_table(spark, {1: [1.0, 2.0, 4.0, 8.0, 16.0]}),
        RelativeTimeRange(-1, 0),
        RelativeTimeRange(-3, -2),
    )
    assert collect_sorted_rows(features_df)[-1][2:] == (
        12.0,
        3.0,
        2,
        16 / 12,
        pytest.approx(4.0),
        0.5,
    )


def test_features_are_independent_of_future_hours_and_other_cells(spark):
    baseline_totals = [100.1 + hour % 7 for hour in range(48)]
    baseline_df = feature_table(hourly_table(spark, {1: baseline_totals}))
    perturbed_df = feature_table(
        hourly_table(
            spark,
            {1: [*baseline_totals[:24], 1e5, *baseline_totals[25:]], 2: [1e9] * 48},
        )
    )
    assert (
        collect_sorted_rows(baseline_df)[:24] == collect_sorted_rows(perturbed_df)[:24]
    )
    assert collect_sorted_rows(baseline_df)[24] != collect_sorted_rows(perturbed_df)[24]


def test_leakage_check_fails_on_lookahead_feature(spark, tmp_path, monkeypatch):
    def with_leaky_features(hourly_df):
        all_time_peak = F.max("total_activity").over(Window.partitionBy("grid_id"))
        return with_features(hourly_df).withColumn("peak_ratio", all_time_peak)

    monkeypatch.setattr(
        quality,
        "count_leaks",
        lambda hourly_df: count_leaks(hourly_df, with_leaky_features),
    )
    with pytest.raises(DataQualityError, match="5 rows see the future"):
        quality.check_feature_leakage(
            spark, hourly_table(spark, {1: [4.0] * 10}), tmp_path
        )


def test_append_features_is_idempotent_and_matches_full_rebuild(
    spark, tmp_path, hard_cells
):
    hourly_df = hourly_table(spark, hard_cells)
    history_df = hourly_df.filter(F.col("ts") <= time_literal(at(200)))
    assert set(
        build_features(spark, history_df, tmp_path).report["unusable_values"].values()
    ) == {0}
    appended_counts = [
        append_features(spark, history_df, hourly_df, tmp_path).report["rows"]
        for _ in range(2)
    ]
    assert appended_counts == [hourly_df.count() - history_df.count(), 0]
    stored_df = OutputFolder(spark, tmp_path).read(FEATURE_TABLE).drop("activity_date")
    assert_same_rows(stored_df.toArrow(), feature_table(hourly_df).toArrow())


def test_serving_table_rejects_and_names_missing_features(spark, tmp_path):
    hourly_df = hourly_table(spark, {1: [4.0]}).withColumn(
        "internet_activity", F.lit(float("nan"))
    )
    with pytest.raises(DataQualityError, match="missing features: internet_share"):
        publish_newest_features(spark, hourly_df, tmp_path)
    assert OutputFolder(spark, tmp_path).current() == []
