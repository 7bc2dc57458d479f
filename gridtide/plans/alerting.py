"""Publish rule alerts and anomaly scores."""

from typing import Literal

from pyspark.sql import SparkSession

from gridtide.concurrency import run_concurrently
from gridtide.operators.alerts import (
    DEFAULT_RULES,
    AlertRules,
    apply_activity_floor,
    most_alerted,
    generate_alerts,
    summarize_floor,
    summarize_alert_types,
)
from gridtide.operators.anomalies import BASELINES, Baseline, anomaly_table
from gridtide.sinks.releases import JobResult, OutputFolder, repartition_by_date
from gridtide.sources.tables import Source, read_hourly

ANOMALY_SCORES = "anomaly_scores"


def export_alerts(
    spark: SparkSession, hourly: Source, output: str, rules: AlertRules = DEFAULT_RULES
) -> JobResult:
    """Generate rule alerts, publish them as Parquet, CSV and JSON, and report alert volume metrics."""
    activity = read_hourly(spark, hourly)
    floor = apply_activity_floor(activity, rules)
    floor_stats = summarize_floor(floor)
    with OutputFolder(spark, output).release() as release:
        alerts = release.write_table(
            "alerts", generate_alerts(activity, floor, rules).drop("floor_value")
        )
        type_stats, top_cells, *_ = run_concurrently(
            spark,
            lambda: summarize_alert_types(alerts, floor_stats["grid_hours"]).collect(),
            lambda: most_alerted(alerts).collect(),
            lambda: release.write_csv("alerts_csv", alerts),
            lambda: release.write_json("alerts_json", alerts),
        )
        stats_by_type = {row.alert_type: row for row in type_stats}
        release.report(
            **floor_stats,
            alerts_by_type={
                name: row.alert_count for name, row in stats_by_type.items()
            },
            alerts_per_grid_hour=stats_by_type["ALL"].alert_ratio,
            most_alerted=[row.asDict() for row in top_cells],
        )
    return release.result(alerts)


def score_anomalies(
    spark: SparkSession,
    hourly: Source,
    output: str,
    baseline: (
        Literal["hour_of_day", "within_day", "past_only"] | Baseline
    ) = "hour_of_day",
) -> JobResult:
    """Publish an anomaly score for every cell-hour.

    ``baseline`` is the name of a built-in baseline or a custom callable; see ``operators.anomalies``.
    """
    if not callable(baseline) and baseline not in BASELINES:
        raise ValueError(
            f"unknown baseline {baseline}; choose from {', '.join(BASELINES)}"
        )
    add_baseline = baseline if callable(baseline) else BASELINES[baseline]
    scores = anomaly_table(
        read_hourly(spark, hourly), lambda df: repartition_by_date(add_baseline(df))
    )
    with OutputFolder(spark, output).release() as release:
        written_scores = release.write_dated(ANOMALY_SCORES, scores, regroup=False)
    return release.result(written_scores)
