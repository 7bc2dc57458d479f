"""The six trailing-window features of a cell at time t.

They use the recent period [t-23h, t] and the earlier period [t-168h, t-24h]. Windows are time-based, so
missing hours are excluded rather than treated as 0. No data after t is used.

=================  ==========================================================
avg_activity       mean recent total
activity_growth    change in that mean relative to the earlier period's mean
active_hours       number of recent rows with positive activity
peak_ratio         maximum recent total divided by the mean
variability        population standard deviation of the recent totals
internet_share     recent internet activity divided by all recent activity
=================  ==========================================================
"""

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.labels import all_labels
from gridtide.functions.measures import is_finite, ratio_or_zero
from gridtide.functions.times import date_of, hours_between, plus_hours, time_literal
from gridtide.operators.frames import (
    distinct_dates,
    filter_time_range,
    figures,
    filter_dates,
)
from gridtide.operators.periods import (
    RelativeTimeRange,
    with_numeric_time,
    with_rounding_errors,
)
from gridtide.schema import FEATURES, MEASURES, TOTALS
from gridtide.sinks.scratch import materialize

RECENT_HOURS = 24
LOOKBACK_HOURS = 168
RECENT_PERIOD = RelativeTimeRange(1 - RECENT_HOURS, 0)
EARLIER_PERIOD = RelativeTimeRange(-LOOKBACK_HOURS, -RECENT_HOURS)


def _derive_features(statistics: DataFrame) -> DataFrame:
    mean = F.col("recent_sum") / F.col("recent_rows")
    earlier_mean = F.col("earlier_mean")
    return statistics.withColumns(
        {
            "avg_activity": mean,
            "activity_growth": ratio_or_zero(mean - earlier_mean, earlier_mean),
            "peak_ratio": ratio_or_zero(F.col("recent_peak"), mean),
            "internet_share": ratio_or_zero(
                F.col("recent_internet"), F.col("recent_sum")
            ),
        }
    ).drop("recent_sum", "recent_peak", "recent_internet")


def _variability() -> Column:
    """Compute the recent standard deviation, using running sums of squares if ten significant digits remain.

    A nearly constant cell or an earlier huge value causes catastrophic cancellation; use the recent totals then.
    """
    row_count = F.col("recent_rows")
    mean = F.col("recent_sum") / F.col("recent_rows")
    sum_squared_deviations = F.nanvl(
        F.col("recent_squares") - F.col("recent_sum") * mean, F.lit(0.0)
    )
    fallback_norm = F.aggregate(
        "recent_totals", F.lit(0.0), lambda acc, total: F.hypot(acc, total - mean)
    )
    deviation_norm = (
        F.when(
            sum_squared_deviations > 1e-5 * F.col("all_squares"),
            F.sqrt(sum_squared_deviations),
        )
        .when(F.array_min("recent_totals") == F.array_max("recent_totals"), 0.0)
        .otherwise(fallback_norm)
    )
    return deviation_norm / F.sqrt(row_count)


def with_features(
    hourly: DataFrame,
    recent: RelativeTimeRange = RECENT_PERIOD,
    earlier: RelativeTimeRange = EARLIER_PERIOD,
    since: Column | None = None,
) -> DataFrame:
    """Add the features, ``recent_rows`` and ``earlier_mean`` to every row, with one shuffle and one sort.

    Rows before ``since`` serve only as lookback history and are excluded from the result.
    """
    total = F.col("total_activity")
    row_count = F.count("*")
    sum_cols = ("total_activity", "internet_activity")
    sums_of_squares = {
        "recent_squares": recent.increase(F.sum(total * total)),
        "all_squares": F.sum(total * total).over(recent.up_to_end),
    }
    statistics = {
        "recent_rows": recent.increase(row_count),
        "recent_sum": recent.sum("total_activity"),
        "recent_internet": recent.sum("internet_activity"),
        "active_hours": recent.increase(F.count_if(total > 0)).cast("int"),
        "earlier_mean": F.try_divide(
            earlier.sum("total_activity"), earlier.increase(row_count)
        ),
    }
    stats_df = with_rounding_errors(with_numeric_time(hourly), *sum_cols).withColumns(
        statistics | sums_of_squares
    )
    lookback_df = filter_time_range(
        stats_df,
        None if since is None else plus_hours(since, min(recent.start, 0)),
        None,
    )
    return _derive_features(
        filter_time_range(
            lookback_df.withColumn(
                "recent_totals", F.collect_list(total).over(recent.frame)
            ),
            since,
            None,
        )
        .withColumns(
            {"recent_peak": F.array_max("recent_totals"), "variability": _variability()}
        )
        .drop("recent_totals", *sums_of_squares, *(f"{name}_lost" for name in sum_cols))
    )


def feature_table(
    hourly: DataFrame,
    recent: RelativeTimeRange = RECENT_PERIOD,
    earlier: RelativeTimeRange = EARLIER_PERIOD,
) -> DataFrame:
    """Return the features of every cell and hour, keyed by ``grid_id`` and ``feature_timestamp``."""
    return with_features(hourly, recent, earlier).select(
        "grid_id", F.col("ts").alias("feature_timestamp"), *FEATURES
    )


def features_at(hourly: DataFrame, as_of_ts: Column) -> DataFrame:
    """Compute the ``with_features`` values for each cell's row at ``as_of_ts`` by aggregating one week of data."""
    ts = F.col("ts")
    anchor = F.col("anchor")
    total = F.col("total_activity")
    is_recent = RECENT_PERIOD.contains(ts, anchor)
    recent_total = F.when(is_recent, total)
    cell_stats = (
        filter_time_range(hourly, plus_hours(as_of_ts, EARLIER_PERIOD.start), as_of_ts)
        .withColumn("anchor", as_of_ts)
        .groupBy("grid_id", "anchor")
        .agg(
            F.max(F.when(ts == anchor, total)).alias("total_activity"),
            F.count(recent_total).alias("recent_rows"),
            F.sum(recent_total).alias("recent_sum"),
            F.max(recent_total).alias("recent_peak"),
            F.sum(F.when(is_recent, F.col("internet_activity"))).alias(
                "recent_internet"
            ),
            F.count_if(recent_total > 0).cast("int").alias("active_hours"),
            F.stddev_pop(recent_total).alias("variability"),
            F.avg(F.when(EARLIER_PERIOD.contains(ts, anchor), total)).alias(
                "earlier_mean"
            ),
        )
    )
    return _derive_features(
        cell_stats.filter(total.isNotNull()).withColumnRenamed("anchor", "ts")
    )


def latest_features(hourly: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return each cell's latest features, their freshness, and whether they cover a full day of data.

    Only key columns are read for the full history; measures are read for the week up to each cell's latest row.
    """
    latest_per_cell = materialize(
        hourly.groupBy("grid_id").agg(F.max("ts").alias("latest_ts"))
    )
    lookback_dates = F.sequence(
        plus_hours(F.col("latest_ts"), EARLIER_PERIOD.start).cast("date"),
        date_of("latest_ts"),
    )
    lookback_df = filter_dates(
        hourly, distinct_dates(latest_per_cell, F.explode(lookback_dates))
    )
    return features_at(
        lookback_df.join(latest_per_cell, "grid_id"), F.col("latest_ts")
    ).select(
        "grid_id",
        F.col("ts").alias("feature_timestamp"),
        *FEATURES,
        F.when(F.col("recent_rows") >= RECENT_HOURS, "OK")
        .otherwise("PARTIAL")
        .alias("data_quality_status"),
        hours_between(F.col("ts"), time_literal(as_of)).alias("freshness_hours"),
    )


def non_finite_counts() -> dict[str, Column]:
    """Return aggregates that count each feature's null, NaN and infinite values."""
    return {name: F.count_if(~is_finite(name)) for name in FEATURES}


def invalid_feature_names() -> Column:
    """Return the names of the non-finite or out-of-range features that prevent a row from being scored."""
    invalid_conditions = {name: ~is_finite(name) for name in FEATURES}
    invalid_conditions["active_hours"] |= ~F.col("active_hours").between(
        0, RECENT_HOURS
    )
    return all_labels(invalid_conditions)


def count_leaks(
    hourly: DataFrame,
    add_features: Callable[[DataFrame], DataFrame] = with_features,
    scale_factor: float = 1000.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Detect leakage: perturb the second half of the history and count, per cell, the rows whose features change.

    Leak-free features change only after the cutoff. Both versions are computed on the same rows to avoid a join.
    """
    span = figures(hourly, first=F.min("ts"), last=F.max("ts"))
    after_cutoff = F.col("ts") > time_literal(
        span["first"] and span["first"] + (span["last"] - span["first"]) // 2
    )
    original = add_features(hourly).withColumn("original", F.struct(*FEATURES))
    perturbed = original.withColumns(
        {
            name: F.when(after_cutoff, F.col(name) * scale_factor).otherwise(
                F.col(name)
            )
            for name in (*MEASURES, *TOTALS)
        }
    )

    def has_changed(name: str) -> Column:
        original_value = F.col("original")[name]
        return F.abs(F.col(name) - original_value) > tolerance * F.greatest(
            F.lit(1.0), F.abs(original_value)
        )

    any_changed = reduce(or_, map(has_changed, FEATURES))
    return (
        add_features(perturbed)
        .groupBy("grid_id")
        .agg(
            F.count_if(~after_cutoff).alias("rows_before"),
            F.count_if(~after_cutoff & any_changed).alias("changed_before"),
            F.count_if(after_cutoff).alias("rows_after"),
            F.count_if(after_cutoff & any_changed).alias("changed_after"),
        )
    )
