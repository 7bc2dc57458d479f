"""Usage reports."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators import rollups, serving
from gridtide.plans.activity_batch import export_daily_totals
from gridtide.queries.inputs import load_clean, load_hourly, load_raw
from gridtide.sinks.scratch import create_scratch_folder


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide daily usage; late records are grouped by event date, not file date."""
    return export_daily_totals(
        spark, load_raw(spark, data_dir), create_scratch_folder(spark, "daily")
    ).table


def grid_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total usage per cell from the cleaned raw records."""
    return rollups.grid_totals(load_clean(spark, data_dir))


def daily_grid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity per cell from the cleaned raw records."""
    return rollups.daily_grid_totals(load_clean(spark, data_dir))


def daily_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest cell-days in the hourly history."""
    return serving.busiest_cell_days(load_hourly(spark, data_dir))


def peak_hour_and_internet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's peak hour and the internet share of total activity."""
    return rollups.compute_network_kpis(load_hourly(spark, data_dir))


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide activity by hour of day."""
    return rollups.hour_of_day_totals(load_hourly(spark, data_dir))


def internet_heavy_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hours by internet activity."""
    return serving.busiest_internet_hours(load_hourly(spark, data_dir))


def internet_heavy_grid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cell-hours by internet share."""
    return serving.top_cell_hours_by_internet_share(load_hourly(spark, data_dir))


def monthly_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage per cell and calendar month for billing."""
    return rollups.monthly_grid_totals(load_hourly(spark, data_dir))


def approx_activity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate activity quartiles per cell-hour, cell-day and cell, for choosing minimum thresholds and labels."""
    return rollups.estimate_quartiles(load_hourly(spark, data_dir))
