"""Build the dashboard panels using only the stored star schema."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.measures import sum_or_zero
from gridtide.functions.times import time_literal
from gridtide.operators.frames import filter_at_time, filter_time_range, latest_time
from gridtide.operators.ranking import top_n
from gridtide.operators.serving import severity_grade
from gridtide.plans.warehouse import DIM_GRID, DIM_TIME, timed_facts
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sinks.scratch import materialize

PANELS = "panels"

_CENTROID_COLUMNS = ("centroid_latitude", "centroid_longitude")
_PANEL_COLUMNS = (
    "panel",
    "rank",
    "grid_id",
    "ts",
    "hour_of_day",
    "activity",
    "active_grids",
    "severity",
    *_CENTROID_COLUMNS,
)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def build_dashboard_panels(
    facts: DataFrame, grids: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return the rows of all panels, ranked from 1 within each panel.

    Network totals include every cell, while cell rankings include only mapped cells. A single scan of the facts
    computes the per-cell and per-timestamp totals shared by four panels. The hotspots panel reads only one date.
    """
    as_of_ts = time_literal(as_of)
    activity_desc = F.desc("activity")
    totals = materialize(
        filter_time_range(facts, None, as_of_ts)
        .groupingSets([["grid_id"], ["ts"]], "grid_id", "ts")
        .agg(
            F.sum("total_activity").alias("activity"),
            F.sum("internet_activity").alias("internet"),
        )
    )
    centroids = grids.select("grid_id", *_CENTROID_COLUMNS)
    by_time = totals.filter(F.isnotnull("ts"))
    by_cell = totals.select("grid_id", "activity").join(centroids, "grid_id")
    by_hour = by_time.groupBy(F.hour("ts").alias("hour_of_day")).agg(
        F.sum("activity").alias("activity")
    )
    current_df = filter_at_time(facts, as_of_ts).select(
        "grid_id",
        "ts",
        F.col("total_activity").alias("activity"),
        severity_grade().alias("severity"),
    )
    panels = {
        "hotspots": top_n(
            current_df.join(centroids, "grid_id"), 10, activity_desc, "grid_id"
        ),
        "top_grids": top_n(by_cell, 10, activity_desc, "grid_id"),
        "hourly_trend": top_n(by_hour, 24, activity_desc, "hour_of_day"),
        "internet_windows": top_n(
            by_time.select("ts", F.col("internet").alias("activity")),
            20,
            activity_desc,
            "ts",
        ),
    }
    panels["overview"] = _union_by_name(
        by_time.select("activity"),
        by_cell.agg(F.count("*").alias("active_grids")),
        panels["top_grids"].filter(F.col("rank") == 1).select("grid_id"),
        panels["hourly_trend"].filter(F.col("rank") == 1).select("hour_of_day"),
    ).agg(
        F.lit(1).alias("rank"),
        as_of_ts.alias("ts"),
        sum_or_zero("activity").alias("activity"),
        F.max("active_grids").alias("active_grids"),
        F.coalesce(F.max("grid_id"), F.lit(0)).alias("grid_id"),
        F.max("hour_of_day").alias("hour_of_day"),
    )
    return _union_by_name(
        *(df.withColumn("panel", F.lit(name)) for name, df in panels.items())
    ).select(*_PANEL_COLUMNS)


def refresh_dashboard(
    spark: SparkSession, warehouse: str, output: str, as_of: datetime | None = None
) -> JobResult:
    """Publish the overview, hotspots with severity, top cells, hourly trend and internet peaks from a warehouse.

    Facts after ``as_of`` are excluded. It defaults to the latest timestamp in the warehouse.
    """
    snapshot = OutputFolder(spark, warehouse).snapshot()
    panels = build_dashboard_panels(
        timed_facts(snapshot),
        snapshot.read(DIM_GRID),
        as_of or latest_time(snapshot.read(DIM_TIME)),
    )
    return OutputFolder(spark, output).publish(PANELS, panels)
