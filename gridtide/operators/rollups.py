"""Aggregations by cell and calendar period. They accept either clean records or the hourly table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.measures import sum_columns, total_columns
from gridtide.functions.times import date_of
from gridtide.schema import HOURLY_KEY, MEASURES

USAGE_COLUMNS = ("total_sms", "total_calls", "internet_activity", "total_activity")


def hourly_summary(clean: DataFrame) -> DataFrame:
    """Build the hourly table: one row per cell and timestamp, summed over countries and files.

    Partial aggregation runs before the shuffle, so a hot cell shuffles only one row per task and hour.
    """
    return (
        clean.groupBy(*HOURLY_KEY)
        .agg(*sum_columns(*MEASURES))
        .withColumns(total_columns())
    )


def daily_totals(activity: DataFrame, *group_cols: str) -> DataFrame:
    """Sum SMS, call, internet and total activity per date."""
    return activity.groupBy(*group_cols, date_of("ts").alias("activity_date")).agg(
        *sum_columns(*USAGE_COLUMNS)
    )


def grid_totals(activity: DataFrame, *group_cols: str) -> DataFrame:
    """Sum SMS, call, internet and total activity per cell."""
    return activity.groupBy(*group_cols, "grid_id").agg(*sum_columns(*USAGE_COLUMNS))


def daily_grid_totals(activity: DataFrame) -> DataFrame:
    """Sum total activity per date and cell."""
    return activity.groupBy(date_of("ts").alias("activity_date"), "grid_id").agg(
        F.sum("total_activity").alias("daily_activity")
    )


def hour_of_day_totals(activity: DataFrame) -> DataFrame:
    """Sum total activity per hour of day."""
    return activity.groupBy(F.hour("ts").alias("hour_of_day")).agg(
        *sum_columns("total_activity")
    )


def monthly_grid_totals(hourly: DataFrame) -> DataFrame:
    """Sum usage per calendar month and cell, and count the hours and days with data."""
    day = date_of("ts")
    # A bitmask with one bit per day of the month counts distinct days without a second shuffle.
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day))
    return hourly.groupBy(F.trunc(day, "month").alias("month_start"), "grid_id").agg(
        *sum_columns(*USAGE_COLUMNS),
        F.count("*").alias("hours_reported"),
        F.bit_count(F.bit_or(day_bit)).alias("days_reported"),
    )


def compute_network_kpis(activity: DataFrame) -> DataFrame:
    """Return the network's peak hour and the internet share of total activity. Empty input yields no rows."""
    hourly_totals = activity.groupBy(
        date_of("ts").alias("peak_date"), F.hour("ts").alias("peak_hour")
    ).agg(*sum_columns("total_activity", "internet_activity"))
    return (
        hourly_totals.agg(
            F.min(F.struct(-F.col("total_activity"), "peak_date", "peak_hour")).alias(
                "peak"
            ),
            F.max("total_activity").alias("peak_activity"),
            F.try_divide(F.sum("internet_activity"), F.sum("total_activity")).alias(
                "internet_share"
            ),
        )
        .filter(F.col("peak").isNotNull())
        .select("peak.peak_date", "peak.peak_hour", "peak_activity", "internet_share")
    )


def estimate_quartiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate activity quartiles per cell-hour, cell-day and cell, with a relative rank error of 1/``accuracy``."""

    def compute_quartiles(population: str, df: DataFrame, column: str) -> DataFrame:
        sketch = df.agg(
            F.count(column).alias("value_count"),
            F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy).alias("estimates"),
        )
        return sketch.select(
            "value_count", F.posexplode("estimates").alias("index", "estimate")
        ).select(
            F.lit(population).alias("population"),
            ((F.col("index") + 1) * 25).alias("percentile"),
            "value_count",
            "estimate",
        )

    daily = daily_grid_totals(hourly)
    return (
        compute_quartiles("grid_hour", hourly, "total_activity")
        .unionByName(compute_quartiles("grid_day", daily, "daily_activity"))
        .unionByName(
            compute_quartiles(
                "grid",
                daily.groupBy("grid_id").agg(*sum_columns("daily_activity")),
                "daily_activity",
            )
        )
    )
