"""Dashboard queries over the hourly table.

Queries are relative to an ``as_of`` event time, which defaults to the table's latest timestamp.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.labels import all_labels, first_label
from gridtide.functions.measures import is_missing, sum_columns
from gridtide.functions.times import date_of, hours_between, plus_hours, time_literal
from gridtide.operators.features import RECENT_PERIOD, features_at
from gridtide.operators.frames import (
    filter_at_time,
    filter_time_range,
    figures,
    latest_time,
    filter_dates,
)
from gridtide.operators.geography import cell_locations, distinct_grid_ids
from gridtide.operators.ranking import top_n, top_n_per_group
from gridtide.operators.rollups import daily_grid_totals
from gridtide.operators.skew import find_hot_keys, join_salted
from gridtide.schema import FEATURES
from gridtide.sinks.scratch import materialize

# Minimum activity for a critical or high alert; anything lower is medium.
SEVERITY_THRESHOLDS = {"critical": 5000, "high": 3000}


def _activity_columns() -> list[Column]:
    return [
        F.col("total_sms").alias("sms_activity"),
        F.col("total_calls").alias("call_activity"),
        F.col("internet_activity"),
        F.col("total_activity"),
    ]


def _resolve_as_of(hourly: DataFrame, as_of: datetime | None) -> Column:
    return time_literal(as_of or latest_time(hourly))


def busiest_cells(activity: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cells by total activity over the whole table."""
    return top_n(
        activity.groupBy("grid_id").agg(*sum_columns("total_activity")),
        limit,
        F.desc("total_activity"),
        "grid_id",
    )


def busiest_mapped_cells(
    hourly: DataFrame, cells: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top mapped cells by total activity, with their centre coordinates."""
    mapped_totals = (
        cell_locations(cells)
        .drop("area")
        .join(hourly.groupBy("grid_id").agg(*sum_columns("total_activity")), "grid_id")
    )
    return top_n(mapped_totals, limit, F.desc("total_activity"), "grid_id")


def busiest_cell_days(activity: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cell-days by activity, ranked across all dates."""
    return top_n(
        daily_grid_totals(activity),
        limit,
        F.desc("daily_activity"),
        "activity_date",
        "grid_id",
    )


def busiest_internet_hours(hourly: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top hours by network-wide internet activity."""
    hourly_totals = hourly.groupBy("ts").agg(
        F.sum("internet_activity").alias("internet_usage")
    )
    return top_n(hourly_totals, limit, F.desc("internet_usage"), "ts")


def top_cell_hours_by_internet_share(
    hourly: DataFrame, limit: int = 20, share_threshold: float = 0.5
) -> DataFrame:
    """Return the top cell-hours by internet share, rounded to four decimals before ranking."""
    share = F.try_divide("internet_activity", "total_activity")
    above_threshold = hourly.filter(share > share_threshold).select(
        "grid_id",
        "ts",
        "internet_activity",
        "total_activity",
        F.round(share, 4).alias("internet_share"),
    )
    return top_n(above_threshold, limit, F.desc("internet_share"), "grid_id", "ts")


def hotspots(
    hourly: DataFrame, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the top cells by total activity in the ``as_of`` hour."""
    current_activity = filter_at_time(hourly, _resolve_as_of(hourly, as_of)).select(
        "grid_id", "ts", *_activity_columns()
    )
    return top_n(
        current_activity, limit, F.desc("total_activity"), "grid_id"
    ).withColumn("status", F.lit("high_activity"))


def severity_grade() -> Column:
    return first_label(
        {
            name: F.col("total_activity") >= threshold
            for name, threshold in SEVERITY_THRESHOLDS.items()
        },
        "medium",
    )


def graded_alerts(
    hourly: DataFrame,
    as_of: datetime | None = None,
    limit: int = 10,
    severity: str | None = None,
) -> DataFrame:
    """Return the top cells at ``as_of`` (or for every hour if omitted), with a severity based on fixed thresholds.

    The ``severity`` filter is case-insensitive and runs after the top-N limit, so it never adds lower-ranked cells.
    """
    if as_of is not None:
        hourly = filter_at_time(hourly, time_literal(as_of))
    alerts = top_n_per_group(
        hourly, ["ts"], limit, F.desc("total_activity"), "grid_id"
    ).select(
        "ts",
        "rank",
        "grid_id",
        severity_grade().alias("severity"),
        F.lit("open").alias("status"),
        *_activity_columns(),
    )
    return (
        alerts
        if severity is None
        else alerts.filter(F.col("severity") == severity.lower())
    )


def _top_movers(
    features: DataFrame, limit: int, current_col: str, baseline: Column, growth: Column
) -> DataFrame:
    movers = features.select(
        "grid_id",
        F.col("ts").alias("as_of"),
        F.col(current_col).alias("current_activity"),
        baseline.alias("baseline_activity"),
        growth.alias("growth"),
    )
    return top_n(movers, limit, F.desc_nulls_last("growth"), "grid_id")


def movers_by_growth(
    hourly: DataFrame, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the top cells by growth of their trailing 24-hour mean relative to the preceding week."""
    growth = F.col("activity_growth")
    features = features_at(hourly, _resolve_as_of(hourly, as_of))
    movers = _top_movers(
        features,
        limit,
        "avg_activity",
        F.try_divide("avg_activity", 1 + growth),
        growth,
    )
    return movers.withColumn("label", F.lit("sharp increase vs baseline"))


def movers_by_ratio(
    hourly: DataFrame, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the top cells by the ratio of their activity at ``as_of`` to their mean over the preceding week."""
    features = features_at(hourly, _resolve_as_of(hourly, as_of))
    ratio = F.try_divide("total_activity", "earlier_mean")
    return _top_movers(features, limit, "total_activity", F.col("earlier_mean"), ratio)


def _daily_cumulative_leaders(hourly: DataFrame) -> DataFrame:
    """Return daily metrics and the top ``cell`` and ``hour`` of day by running total, among those active that date."""
    dimension_keys = F.create_map(
        F.lit("cell"), F.col("grid_id"), F.lit("hour"), F.hour("ts").cast("bigint")
    )
    unpivoted = hourly.select(
        "ts", "total_activity", F.explode(dimension_keys).alias("contest", "contender")
    )
    daily = unpivoted.groupBy(date_of("ts").alias("day"), "contest", "contender").agg(
        F.sum("total_activity").alias("activity"), F.max("ts").alias("last_ts")
    )
    window = Window.partitionBy("contest", "contender").orderBy("day")
    is_cell = F.col("contest") == "cell"
    running_totals = daily.withColumns(
        {
            "so_far": F.sum("activity").over(window),
            "day_number": F.row_number().over(window),
        }
    )
    sort_key = F.struct(-F.col("so_far"), "contender")
    return running_totals.groupBy("day").agg(
        F.min(F.when(is_cell, sort_key)).alias("cell"),
        F.min(F.when(~is_cell, sort_key)).alias("hour"),
        F.count_if(is_cell & (F.col("day_number") == 1)).alias("newcomers"),
        F.sum(F.when(~is_cell, F.col("activity"))).alias("activity"),
        F.max("last_ts").alias("as_of"),
    )


def compute_cumulative_overview(hourly: DataFrame) -> DataFrame:
    """Compute cumulative activity, active cell count, peak hour and top cell as of each date's last hour.

    Running totals never decrease, so the leader at a date is the highest-ranked daily leader up to that date. The
    final window therefore processes one row per date instead of one row per cell and date.
    """
    cumulative_window = Window.orderBy("day")
    return _daily_cumulative_leaders(hourly).select(
        "as_of",
        F.sum("activity").over(cumulative_window).alias("total_activity"),
        F.sum("newcomers").over(cumulative_window).alias("active_grids"),
        F.min("hour")
        .over(cumulative_window)["contender"]
        .cast("int")
        .alias("peak_hour"),
        F.min("cell").over(cumulative_window)["contender"].alias("top_grid"),
    )


def overview(hourly: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return a single-row overview of activity up to and including ``as_of``, or no rows if there is no data."""
    daily_overviews = compute_cumulative_overview(
        filter_time_range(hourly, None, _resolve_as_of(hourly, as_of))
    )
    return daily_overviews.orderBy(F.desc("as_of")).limit(1)


def _matches_lookup_filters() -> Column:
    """Return a predicate for rows in the 24 hours up to ``as_of`` that match the optional date and hour filters."""
    ts = F.col("ts")
    as_of = F.col("as_of")
    on_date = F.col("on_date")
    at_hour = F.col("at_hour")
    return (
        RECENT_PERIOD.contains(ts, as_of)
        & (on_date.isNull() | (on_date == date_of("ts")))
        & (at_hour.isNull() | (at_hour == F.hour("ts")))
    )


def cell_activity(
    hourly: DataFrame,
    grid_id: int,
    as_of: datetime | None = None,
    on_date: date | None = None,
    at_hour: int | None = None,
) -> DataFrame:
    """Return one cell's last 24 hours in time order, optionally filtered by date or hour of day."""
    filter_columns = {
        "as_of": _resolve_as_of(hourly, as_of),
        "on_date": F.lit(on_date).cast("date"),
        "at_hour": F.lit(at_hour).cast("int"),
    }
    recent_activity = filter_time_range(
        hourly,
        plus_hours(filter_columns["as_of"], RECENT_PERIOD.start),
        filter_columns["as_of"],
    )
    matches = (
        recent_activity.filter(F.col("grid_id") == grid_id)
        .withColumns(filter_columns)
        .filter(_matches_lookup_filters())
    )
    return matches.select("ts", *_activity_columns()).orderBy("ts")


def lookup_cell_activity(
    lookups: DataFrame, hourly: DataFrame, cells: DataFrame
) -> DataFrame:
    """Run a batch of ``cell_activity`` lookups, returning one row per match or a status row for an unmatched request.

    The scan is pruned to the requested dates and grid ID range, and each request joins to at most two dates.
    Requests are materialized first so that a small batch is broadcast and the hourly table is not shuffled.
    """
    request_cols = ["lookup_id", "grid_id", "as_of", "listed"]
    hot_keys = find_hot_keys(lookups, "grid_id")
    known_grids = distinct_grid_ids(cells).withColumn("listed", F.lit(True))
    resolved_lookups = lookups.withColumn(
        "as_of", F.coalesce("as_of", _resolve_as_of(hourly, None))
    )
    requests = materialize(
        join_salted(
            resolved_lookups, known_grids, "grid_id", "lookup_id", "left", hot_keys
        )
    )
    start_date = plus_hours(F.col("as_of"), RECENT_PERIOD.start).cast("date")
    requests_by_day = requests.filter("listed").withColumn(
        "day", F.explode(F.array_distinct(F.array(start_date, date_of("as_of"))))
    )
    scan_bounds = figures(
        requests_by_day,
        days=F.collect_set("day"),
        lowest=F.min("grid_id"),
        highest=F.max("grid_id"),
    )
    pruned_hourly = filter_dates(hourly, scan_bounds["days"]).filter(
        F.col("grid_id").between(scan_bounds["lowest"], scan_bounds["highest"])
    )
    matches = (
        join_salted(
            requests_by_day,
            pruned_hourly.withColumn("day", date_of("ts")),
            ["grid_id", "day"],
            "lookup_id",
            hot=hot_keys,
        )
        .filter(_matches_lookup_filters())
        .select(*request_cols, "ts", *_activity_columns())
    )
    match_count = F.col("interval_count")
    status = first_label(
        {"unknown_grid": F.col("listed").isNull(), "empty": match_count == 0}, "ok"
    )
    return (
        matches.unionByName(requests.select(*request_cols), allowMissingColumns=True)
        .withColumn(
            "interval_count",
            F.count("ts").over(Window.partitionBy("lookup_id")).cast("int"),
        )
        .filter(F.col("ts").isNotNull() | (match_count == 0))
        .select(
            "lookup_id",
            "grid_id",
            "as_of",
            status.alias("status"),
            match_count,
            *matches.drop(*request_cols).columns,
        )
    )


def lookup_cell_details(
    lookups: DataFrame,
    cell_dimension: DataFrame,
    stored_features: DataFrame,
    now: datetime | None = None,
) -> DataFrame:
    """Return each requested cell's location, stored features and their age (by default, relative to the latest row).

    ``status`` is unknown_grid if the cell is not on the map, no_features if it has no feature row,
    missing_features if any features are null or NaN (listed in ``missing``), and ok otherwise.
    """
    now = time_literal(now or latest_time(stored_features, "feature_timestamp"))
    features = stored_features.select(
        "grid_id",
        "feature_timestamp",
        *FEATURES,
        "data_quality_status",
        hours_between(F.col("feature_timestamp"), now).alias("freshness_hours"),
        all_labels({name: is_missing(name) for name in FEATURES}).alias("missing"),
    )
    profiles = cell_dimension.join(features, "grid_id", "left")
    status_conditions = {
        "unknown_grid": F.col("geometry_reference").isNull(),
        "no_features": F.col("missing").isNull(),
        "missing_features": F.array_size("missing") > 0,
    }
    return join_salted(lookups, profiles, "grid_id", "lookup_id", "left").select(
        "lookup_id",
        "grid_id",
        first_label(status_conditions, "ok").alias("status"),
        *profiles.drop("grid_id").columns,
    )
