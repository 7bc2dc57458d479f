"""Queries for rule-based alerts."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.times import calendar_columns
from gridtide.operators.alerts import (
    apply_activity_floor,
    most_alerted,
    generate_alerts,
    summarize_floor,
    summarize_alert_types,
)
from gridtide.plans.alerting import export_alerts
from gridtide.queries.inputs import load_hourly
from gridtide.sinks.scratch import create_scratch_folder


def activity_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's total activity and whether it meets the lower-quartile threshold for alerting."""
    return apply_activity_floor(load_hourly(spark, data_dir)).drop("grid_hours")


def rule_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the high-activity, drop and spike alerts for the full history."""
    return export_alerts(
        spark, load_hourly(spark, data_dir), create_scratch_folder(spark, "alerts")
    ).table


def daily_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts, computing the activity floor and baselines per date to match daily runs."""
    period_columns = ["activity_date"]
    hourly = load_hourly(spark, data_dir).withColumns(calendar_columns(*period_columns))
    return generate_alerts(
        hourly,
        apply_activity_floor(hourly, period=period_columns),
        period=period_columns,
    ).drop("reason")


def alert_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count, affected cell count and alert rate per cell-hour for each rule."""
    hourly = load_hourly(spark, data_dir)
    cell_eligibility = apply_activity_floor(hourly)
    return summarize_alert_types(
        generate_alerts(hourly, cell_eligibility),
        summarize_floor(cell_eligibility)["grid_hours"],
    )


def top_alerting_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by alert count."""
    hourly = load_hourly(spark, data_dir)
    return most_alerted(generate_alerts(hourly, apply_activity_floor(hourly)))
