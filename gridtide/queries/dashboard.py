"""Queries for the operator dashboard."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators import serving
from gridtide.operators.evidence import map_statuses
from gridtide.plans.dashboard import refresh_dashboard
from gridtide.plans.feature_store import look_up_profiles
from gridtide.plans.warehouse import load_star
from gridtide.queries.inputs import load_cells, load_hourly
from gridtide.sinks.scratch import create_scratch_folder
from gridtide.sources.tables import load_table


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative overview metrics as of each day's last hour."""
    return serving.compute_cumulative_overview(load_hourly(spark, data_dir))


def grid_activity_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested cell's last 24 hours of activity for each drill-down request."""
    lookups = load_table(spark, data_dir, "grid_lookups")
    return serving.lookup_cell_activity(
        lookups, load_hourly(spark, data_dir), load_cells(spark, data_dir)
    )


def grid_profile_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell location and stored features for each drill-down request, flagging any that are missing."""
    lookups, features = (
        load_table(spark, data_dir, name)
        for name in ("grid_lookups", "stored_features")
    )
    return look_up_profiles(spark, lookups, load_cells(spark, data_dir), features)


def warehouse_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into the star schema and return the rows for the five dashboard panels."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    load_star(
        spark, load_hourly(spark, data_dir), load_cells(spark, data_dir), warehouse_dir
    )
    return refresh_dashboard(
        spark, warehouse_dir, create_scratch_folder(spark, "dashboard")
    ).table


def current_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by activity in the latest hour."""
    return serving.hotspots(load_hourly(spark, data_dir))


def severity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour's ten most active cells as critical, high or medium using fixed activity thresholds."""
    return serving.graded_alerts(load_hourly(spark, data_dir))


def top_movers_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by activity growth in the last 24 hours relative to the preceding week."""
    return serving.movers_by_growth(load_hourly(spark, data_dir))


def top_movers_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by the ratio of latest-hour activity to their weekly mean."""
    return serving.movers_by_ratio(load_hourly(spark, data_dir))


def map_status_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest hour's hotspots and alerts into one status per mapped cell."""
    return map_statuses(load_hourly(spark, data_dir), load_cells(spark, data_dir))
