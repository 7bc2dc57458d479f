"""Score each cell-hour by its deviation from the cell's baseline, and find patterns among the anomalies.

A baseline is any function that takes the hourly table and adds ``baseline_activity`` and
``baseline_confidence``, the number of rows it was computed from. Three baselines are built in.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.labels import format_template, first_label, is_true
from gridtide.functions.measures import ratio_or_zero, format_rounded_integer
from gridtide.functions.times import (
    MICROS_PER_HOUR,
    date_of,
    epoch_micros,
    plus_hours,
    time_literal,
)
from gridtide.operators.medians import (
    compute_expanding_medians,
    with_cell_median,
    with_median_as_of_date,
    with_median_of_other_hours,
    with_leave_one_out_median,
)

Baseline = Callable[[DataFrame], DataFrame]

# A cell-hour is anomalous above this score, and labeled LOW below this fraction of its baseline.
ANOMALY_THRESHOLD = 3.0
LOW_ACTIVITY_RATIO = 0.5

# Explanation templates for saved scores, and the deviation beyond which they include a percentage.
_ABOVE_BASELINE_TEMPLATE = "Activity {current} is {percent}% above baseline {baseline}"
_BELOW_BASELINE_TEMPLATE = "Activity {current} is {percent}% below baseline {baseline}"
_WITHIN_RANGE_TEMPLATE = "Activity {current} within normal range of baseline {baseline}"
EXPLANATION_DEVIATION_THRESHOLD = 0.5


def _with_baseline_fallback(
    df: DataFrame, median_col: str = "cell_median", count_col: str = "cell_rows"
) -> DataFrame:
    """Use the bucket median as the baseline, falling back to ``median_col`` if the bucket has no other rows."""
    has_bucket_rows = F.col("bucket_rows") > 0
    return df.withColumns(
        {
            "baseline_activity": F.when(
                has_bucket_rows, F.col("bucket_median")
            ).otherwise(F.col(median_col)),
            "baseline_confidence": F.when(
                has_bucket_rows, F.col("bucket_rows")
            ).otherwise(F.col(count_col)),
        }
    ).drop("bucket_median", "bucket_rows")


def hour_of_day_baseline(hourly: DataFrame) -> DataFrame:
    """Add a leave-one-out median baseline per cell and hour of day, using both earlier and later days."""
    df = with_cell_median(hourly).withColumn("hour_of_day", F.hour("ts"))
    return _with_baseline_fallback(
        with_leave_one_out_median(
            df, ["grid_id", "hour_of_day"], "bucket_median", "bucket_rows"
        )
    )


def within_day_baseline(hourly: DataFrame) -> DataFrame:
    """Add a baseline from the median of the cell's other hours on the same date. Requires little history."""
    return _with_baseline_fallback(
        with_median_of_other_hours(
            with_cell_median(hourly), "bucket_median", "bucket_rows"
        )
    )


def past_only_baseline(hourly: DataFrame) -> DataFrame:
    """Add a baseline from the median of the cell's earlier rows at the same hour of day, with no look-ahead."""
    return _with_baseline_fallback(
        compute_expanding_medians(hourly), "past_median", "past_rows"
    )


def cells_with_unseen_hours(hourly: DataFrame, first_date: date) -> DataFrame:
    """Return the cells that report at some hour of day for the first time on or after ``first_date``."""
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("ts"))
    is_new = date_of("ts") >= first_date
    has_unseen_hour = F.bit_or(hour_bit) != F.bit_or(
        F.when(is_new, 0).otherwise(hour_bit)
    )
    return (
        hourly.groupBy("grid_id")
        .agg(has_unseen_hour.alias("unseen"))
        .filter("unseen")
        .select("grid_id")
    )


def as_of_date_baseline(first_date: date, has_unseen_hours: bool = True) -> Baseline:
    """Return a point-in-time hour-of-day baseline, as of the end of each row's date and null before ``first_date``.

    Only cells with unseen hours need the fallback to the cell-level median. For other cells, set
    ``has_unseen_hours`` to false to skip the extra sort.
    """

    def add_baseline(hourly: DataFrame) -> DataFrame:
        bucket_cols = ("bucket_median", "bucket_rows")
        cell_cols = ("known_median", "known_rows")
        df = hourly.withColumn("hour_of_day", F.hour("ts"))
        df = with_median_as_of_date(
            df, ["grid_id", "hour_of_day"], first_date, *bucket_cols
        )
        if not has_unseen_hours:
            return _with_baseline_fallback(df, *bucket_cols)
        return _with_baseline_fallback(
            with_median_as_of_date(df, ["grid_id"], first_date, *cell_cols), *cell_cols
        ).drop(*cell_cols)

    return add_baseline


BASELINES = {
    "hour_of_day": hour_of_day_baseline,
    "within_day": within_day_baseline,
    "past_only": past_only_baseline,
}


def with_anomaly_scores(
    hourly: DataFrame, baseline: Baseline = hour_of_day_baseline
) -> DataFrame:
    """Add the baseline, ``pct_deviation``, ``anomaly_score`` and ``direction``; null without a baseline."""
    actual = F.col("total_activity")
    expected = F.col("baseline_activity")
    deviation = ratio_or_zero(actual - expected, expected)
    direction = first_label(
        {"HIGH": actual > expected, "LOW": actual < LOW_ACTIVITY_RATIO * expected},
        "NORMAL",
    )
    scores = {
        "pct_deviation": deviation,
        "anomaly_score": F.abs(deviation),
        "direction": direction,
    }
    return baseline(hourly).withColumns(
        {name: F.when(expected.isNotNull(), value) for name, value in scores.items()}
    )


def _explanation() -> Column:
    deviation = F.col("pct_deviation")
    fields = {
        "current": format_rounded_integer(F.col("total_activity")),
        "baseline": format_rounded_integer(F.col("baseline_activity")),
        "percent": format_rounded_integer(100 * F.abs(deviation)),
    }
    return (
        F.when(
            deviation > EXPLANATION_DEVIATION_THRESHOLD,
            format_template(_ABOVE_BASELINE_TEMPLATE, **fields),
        )
        .when(
            deviation < -EXPLANATION_DEVIATION_THRESHOLD,
            format_template(_BELOW_BASELINE_TEMPLATE, **fields),
        )
        .otherwise(format_template(_WITHIN_RANGE_TEMPLATE, **fields))
    )


def anomaly_table(
    hourly: DataFrame, baseline: Baseline = hour_of_day_baseline
) -> DataFrame:
    """Return an anomaly score and explanation for each cell-hour that has a baseline."""
    scored = with_anomaly_scores(hourly, baseline).filter(
        F.col("baseline_activity").isNotNull()
    )
    return scored.select(
        "grid_id",
        "ts",
        F.col("total_activity").alias("current_activity"),
        "baseline_activity",
        F.abs(F.col("total_activity") - F.col("baseline_activity")).alias(
            "absolute_deviation"
        ),
        "pct_deviation",
        "direction",
        "anomaly_score",
        "baseline_confidence",
        _explanation().alias("reason"),
    )


def is_anomalous(score: Column | str = "anomaly_score") -> Column:
    """Return whether a score exceeds ``ANOMALY_THRESHOLD``; false for a null score."""
    return is_true(
        (F.col(score) if isinstance(score, str) else score) > ANOMALY_THRESHOLD
    )


def summarize_history(scored: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return each cell's interval count, anomaly count, maximum score and latest anomaly time before ``cutoff``."""
    prior_score = F.when(F.col("ts") < time_literal(cutoff), F.col("anomaly_score"))
    return scored.groupBy("grid_id").agg(
        F.count(prior_score).alias("prior_intervals"),
        F.count_if(is_anomalous(prior_score)).alias("prior_anomalies"),
        F.max(prior_score).alias("max_prior_score"),
        F.max(F.when(is_anomalous(prior_score), F.col("ts"))).alias("last_anomaly_ts"),
    )


def find_anomaly_episodes(scored: DataFrame) -> DataFrame:
    """Group each cell's anomalies into maximal runs of rows exactly one hour apart, including single-row runs."""
    # Gaps and islands: the timestamp minus the row number (in hours) is constant within a run. Rows can
    # only form a run if they have the same offset from the hour, so each offset is numbered separately.
    offset = F.pmod(epoch_micros("ts"), F.lit(MICROS_PER_HOUR))
    row_number = F.row_number().over(
        Window.partitionBy("grid_id", offset).orderBy("ts")
    )
    return (
        scored.filter(is_anomalous())
        .withColumn("chain", plus_hours(F.col("ts"), -row_number))
        .groupBy("grid_id", "chain")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").cast("int").alias("hours"),
            F.max("anomaly_score").alias("peak_score"),
            F.sum(F.col("total_activity") - F.col("baseline_activity")).alias(
                "excess_activity"
            ),
        )
        .drop("chain")
    )


def find_recurring_anomaly_hours(scored: DataFrame, min_days: int = 2) -> DataFrame:
    """Return the hours of day at which a cell was anomalous on at least ``min_days`` dates."""
    group_keys = ["grid_id", "hour_of_day"]
    daily_scores = (
        scored.withColumn("hour_of_day", F.hour("ts"))
        .groupBy(*group_keys, date_of("ts").alias("day"))
        .agg(F.max("anomaly_score").alias("anomaly_score"))
    )
    anomalous_day = F.when(is_anomalous(), F.col("day"))
    return (
        daily_scores.groupBy(*group_keys)
        .agg(
            F.count(anomalous_day).cast("int").alias("anomalous_days"),
            F.count("*").cast("int").alias("observed_days"),
            F.min(anomalous_day).alias("first_date"),
            F.max(anomalous_day).alias("last_date"),
            F.max("anomaly_score").alias("peak_score"),
        )
        .filter(F.col("anomalous_days") >= min_days)
    )
