"""Leave-one-out medians, used as baselines for alerts and anomaly scores.

All medians are computed within one cell of the hourly table. That table has one row per cell and hour, so a
cell's row count is bounded (at most 8,784 a year) regardless of skew in the raw records.
"""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.times import (
    MICROS_PER_HOUR,
    date_of,
    epoch_micros,
    from_epoch_micros,
)
from gridtide.operators.skew import repartition_by_size


def _unbounded_window(ordered_window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole partition. Keeping the ordering lets ranks and aggregates share one sort."""
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_leave_one_out_median(
    df: DataFrame, keys: Sequence[Column | str], median_col: str, count_col: str
) -> DataFrame:
    """Add the median total activity and row count of each row's group, excluding the row itself.

    Removing one row from a sorted group shifts its midpoint by at most one position. The three values
    around the midpoint therefore cover every row, and one sort replaces a median per row.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("total_activity")
    group_window = _unbounded_window(ordered_window)
    position = F.col("_place")
    other_count = F.col(count_col)
    midpoint = F.shiftright(other_count + 1, 1)
    middle_values = {
        f"_middle_{offset}": F.max(
            F.when(position == midpoint + offset, F.col("total_activity"))
        ).over(group_window)
        for offset in range(3)
    }
    first, second, third = (F.col(name) for name in middle_values)
    lower = F.when(position > midpoint, first).otherwise(second)
    upper = F.when(position > midpoint + 1, second).otherwise(third)
    return (
        df.withColumns(
            {
                "_place": F.row_number().over(ordered_window),
                count_col: F.count("*").over(group_window) - 1,
            }
        )
        .withColumns(middle_values)
        .withColumn(
            median_col,
            F.when(other_count % 2 == 1, lower).otherwise((lower + upper) / 2),
        )
        .drop("_place", *middle_values)
    )


def with_cell_median(hourly_df: DataFrame) -> DataFrame:
    """Add the leave-one-out ``cell_median`` and ``cell_rows`` for each cell, unless already present.

    Apply this first: it repartitions by cell, and later windows on finer keys reuse that partitioning.
    """
    if "cell_median" in hourly_df.columns:
        return hourly_df
    return with_leave_one_out_median(
        repartition_by_size(hourly_df, "grid_id"),
        ["grid_id"],
        "cell_median",
        "cell_rows",
    )


def with_median_of_other_hours(
    df: DataFrame, median_col: str, count_col: str
) -> DataFrame:
    """Add the median total activity and row count for the same cell and date, excluding the row's own hour.

    This is a plain leave-one-out median unless off-hour timestamps put several rows in one hour. Only cell-days
    with such timestamps are collected into an array, from which each row filters out its own hour.
    """
    day_keys = ["grid_id", "_date"]
    day_window = _unbounded_window(
        Window.partitionBy(*day_keys).orderBy("total_activity")
    )
    is_irregular = F.col("_irregular")
    other_totals = F.col("_others")
    size = F.array_size(other_totals)
    array_median = (
        F.get(other_totals, F.shiftright(size - 1, 1))
        + F.get(other_totals, F.shiftright(size, 1))
    ) / 2
    micros_since_midnight = F.pmod(epoch_micros("ts"), F.lit(24 * MICROS_PER_HOUR))
    dated_df = df.withColumns(
        {"_date": date_of("ts"), "_hours": micros_since_midnight / MICROS_PER_HOUR}
    )
    hour = F.floor("_hours")
    return (
        with_leave_one_out_median(dated_df, day_keys, median_col, count_col)
        .withColumn("_irregular", F.bool_or(F.col("_hours") != hour).over(day_window))
        .withColumn(
            "_day",
            F.collect_list(
                F.when(is_irregular, F.struct("total_activity", "_hours"))
            ).over(day_window),
        )
        .withColumn(
            "_others",
            F.filter("_day", lambda row: F.floor(row["_hours"]) != hour)[
                "total_activity"
            ],
        )
        .withColumns(
            {
                median_col: F.when(is_irregular, array_median).otherwise(
                    F.col(median_col)
                ),
                count_col: F.when(is_irregular, size).otherwise(F.col(count_col)),
            }
        )
        .drop("_date", "_hours", "_irregular", "_day", "_others")
    )


def with_median_as_of_date(
    df: DataFrame,
    keys: Sequence[str],
    start_date: date,
    median_col: str,
    count_col: str,
) -> DataFrame:
    """Add a point-in-time ``with_leave_one_out_median``, using only data up to and including each row's date.

    Rows before ``start_date`` get nulls. They all tie for first in the window ordering, so no values are collected for them.
    """
    total = F.col("total_activity")
    is_new = F.col("_day") > 0
    other_count = F.col(count_col)
    day_window = Window.partitionBy(*keys).orderBy("_day")
    prior_totals = F.collect_list(total).over(
        day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    day_totals = F.collect_list(F.when(is_new, total)).over(
        day_window.rangeBetween(0, 0)
    )
    as_of_cols = {
        "_known": F.sort_array(F.concat(prior_totals, day_totals)),
        count_col: F.count("*").over(day_window) - 1,
    }

    def get_leave_one_out_value(position: Column) -> Column:
        # Null totals sort first, but collect_list omits them.
        index = position - (other_count + 1 - F.array_size("_known"))
        value, next_value = (
            F.get("_known", (index + offset).cast("int")) for offset in (0, 1)
        )
        return F.when(total.isNull() | (value >= total), next_value).otherwise(value)

    lower = get_leave_one_out_value(F.shiftright(other_count - 1, 1))
    upper = get_leave_one_out_value(F.shiftright(other_count, 1))
    return (
        df.withColumn(
            "_day",
            F.greatest(F.datediff(date_of("ts"), F.lit(start_date)) + 1, F.lit(0)),
        )
        .withColumns(
            {name: F.when(is_new, value) for name, value in as_of_cols.items()}
        )
        .withColumn(
            median_col,
            F.when(other_count % 2 == 1, lower).when(
                other_count > 0, (lower + upper) / 2
            ),
        )
        .drop("_day", "_known")
    )


def compute_expanding_medians(hourly_df: DataFrame) -> DataFrame:
    """Return each row's total with the median and count of its cell's preceding rows, overall and by hour of day.

    Spark's ``median`` over an expanding frame re-sorts the frame for every row. Sorted cells are
    streamed through pandas' rolling median instead, which buffers one batch and one cell at a time.
    """

    def add_medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        class PrecedingRowsIndexer(pd.api.indexers.BaseIndexer):
            def get_window_bounds(self, num_values, min_periods, center, closed, step):
                end = np.arange(num_values, dtype=np.int64)
                return end - self.index_array, end

        def compute_cell_medians(pdf: pd.DataFrame) -> pd.DataFrame:
            for prefix, keys in (
                ("past", ["grid_id"]),
                ("bucket", ["grid_id", "hour"]),
            ):
                pdf = pdf.sort_values(keys, kind="stable", ignore_index=True)
                prior_counts = pdf.groupby(keys).cumcount().to_numpy(np.int64)
                pdf[f"{prefix}_median"] = (
                    pdf["total_activity"]
                    .rolling(PrecedingRowsIndexer(prior_counts), 1)
                    .median()
                )
                pdf[f"{prefix}_rows"] = prior_counts
            return pdf.drop(columns="hour")

        buffer: list[pd.DataFrame] = []
        for batch in batches:
            last_cell_start = batch["grid_id"].searchsorted(batch["grid_id"].iloc[-1])
            if last_cell_start:
                yield compute_cell_medians(
                    pd.concat([*buffer, batch.iloc[:last_cell_start]])
                )
                buffer = []
            buffer.append(batch.iloc[last_cell_start:])
        if buffer:
            yield compute_cell_medians(pd.concat(buffer))

    return (
        hourly_df.select(
            "grid_id",
            epoch_micros("ts").alias("clock"),
            F.hour("ts").alias("hour"),
            "total_activity",
        )
        .repartition("grid_id")
        .sortWithinPartitions("grid_id", "clock")
        .mapInPandas(
            add_medians,
            "grid_id bigint, clock bigint, total_activity double, "
            "past_median double, past_rows bigint, bucket_median double, bucket_rows bigint",
        )
        .withColumn("ts", from_epoch_micros(F.col("clock")))
    )
