import pytest
from pyspark.sql import functions as F

from gridtide.operators.alerts import AlertRules
from gridtide.plans.alerting import export_alerts, score_anomalies
from tests.builders import at, hourly_table, collect_sorted_rows


@pytest.fixture
def hourly(spark):
    """Hourly activity where cell 1 equals each threshold, cell 2 crosses each, and cell 3 is below the floor."""
    return hourly_table(
        spark,
        {1: [20, 10, 15, 10, 10, 10, 5], 2: [10, 10, 21, 10, 10, 10, 4], 3: [1, 1, 9]},
    )


def test_exports_and_reports_alerts_using_exclusive_thresholds(spark, hourly, tmp_path):
    result = export_alerts(spark, hourly, tmp_path)
    assert collect_sorted_rows(result.table, "grid_id", "ts", "alert_type") == [
        (2, at(2), "ACTIVITY_SPIKE"),
        (2, at(2), "HIGH_ACTIVITY"),
        (2, at(6), "ACTIVITY_DROP"),
    ]
    assert result.report == {
        "activity_floor": 43.0,
        "grid_hours": 14,
        "alerts_by_type": {
            "HIGH_ACTIVITY": 1,
            "ACTIVITY_DROP": 1,
            "ACTIVITY_SPIKE": 1,
            "ALL": 3,
        },
        "alerts_per_grid_hour": 3 / 14,
        "most_alerted": [{"rank": 1, "grid_id": 2, "alert_count": 3}],
    }
    reader = spark.read.schema(result.table.schema)
    assert collect_sorted_rows(
        reader.json(f"{result.path}/alerts_json")
    ) == collect_sorted_rows(result.table)
    assert collect_sorted_rows(
        reader.csv(f"{result.path}/alerts_csv", header=True, enforceSchema=False)
    ) == collect_sorted_rows(result.table)


def test_thresholds_are_configurable(spark, hourly, tmp_path):
    rules = AlertRules(
        high_factor=8.5, drop_factor=0, spike_factor=99, floor_quantile=0
    )
    alerts_df = export_alerts(spark, hourly, tmp_path, rules).table
    assert collect_sorted_rows(alerts_df, "grid_id", "reason") == [
        (3, "Current activity exceeds 8.5x baseline")
    ]


def test_score_anomalies_accepts_custom_baseline(spark, tmp_path):
    def with_constant_baseline(df):
        return df.withColumns(
            {"baseline_activity": F.lit(2.5), "baseline_confidence": F.lit(1)}
        )

    scores_df = score_anomalies(
        spark,
        hourly_table(spark, {1: [0.5, 3.5, 10.0]}),
        tmp_path,
        with_constant_baseline,
    ).table
    assert collect_sorted_rows(
        scores_df, "current_activity", "direction", "reason"
    ) == [
        (0.5, "LOW", "Activity 0 is 80% below baseline 2"),
        (3.5, "HIGH", "Activity 4 within normal range of baseline 2"),
        (10.0, "HIGH", "Activity 10 is 300% above baseline 2"),
    ]


def test_score_anomalies_rejects_unknown_baseline(spark, hourly, tmp_path):
    with pytest.raises(ValueError, match="unknown baseline"):
        score_anomalies(spark, hourly, tmp_path, "weekly")
