"""Per-cell rolling aggregates over a time range relative to each row.

Spark recomputes a sliding frame for every row, which for a week means 145 updates per row. A cumulative
frame costs one update, so counts and sums here are the difference of two cumulative frames.
All windows share the same partitioning and ordering, so they need only one shuffle and one sort.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.times import MICROS_PER_HOUR, epoch_micros, plus_hours


def with_numeric_time(hourly_df: DataFrame) -> DataFrame:
    """Add ``clock``, the epoch microseconds that this module's windows are ordered by, unless already present."""
    return (
        hourly_df
        if "clock" in hourly_df.columns
        else hourly_df.withColumn("clock", epoch_micros("ts"))
    )


def _cell_time_window() -> WindowSpec:
    return Window.partitionBy("grid_id").orderBy("clock")


def with_rounding_errors(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``<name>_lost``: the exact rounding error from adding the row's value to the cell's running sum.

    Without this compensation, one very large value would cause precision loss in the differences of all later
    running sums (Dekker 1971). Values must be non-negative.
    """
    preceding_window = _cell_time_window().rowsBetween(Window.unboundedPreceding, -1)

    def compute_rounding_error(name: str) -> Column:
        value = F.col(name)
        prior_sum = F.coalesce(f"{name}_lost", F.lit(0.0))
        return F.least(prior_sum, value) - (
            (prior_sum + value) - F.greatest(prior_sum, value)
        )

    running_sums_df = df.withColumns(
        {f"{name}_lost": F.sum(name).over(preceding_window) for name in columns}
    )
    return running_sums_df.withColumns(
        {f"{name}_lost": compute_rounding_error(name) for name in columns}
    )


@dataclass(frozen=True)
class RelativeTimeRange:
    """An inclusive range from ``start`` to ``end`` hours relative to a row; negative offsets precede it."""

    start: int
    end: int

    def contains(self, ts: Column, anchor: Column) -> Column:
        return ts.between(plus_hours(anchor, self.start), plus_hours(anchor, self.end))

    @property
    def frame(self) -> WindowSpec:
        """The sliding window over the cell's rows in this range."""
        return _cell_time_window().rangeBetween(
            self.start * MICROS_PER_HOUR, self.end * MICROS_PER_HOUR
        )

    @property
    def up_to_end(self) -> WindowSpec:
        """The cumulative window from the cell's first row to the end of this range."""
        return _cell_time_window().rangeBetween(
            Window.unboundedPreceding, self.end * MICROS_PER_HOUR
        )

    def increase(self, aggregate: Column) -> Column:
        """Return the increase in a running count or sum over this range."""
        before_start = _cell_time_window().rangeBetween(
            Window.unboundedPreceding, self.start * MICROS_PER_HOUR - 1
        )
        return F.coalesce(aggregate.over(self.up_to_end), F.lit(0)) - F.coalesce(
            aggregate.over(before_start), F.lit(0)
        )

    def sum(self, column: str) -> Column:
        """Return a column's compensated sum over this range, or 0 if empty. Apply ``with_rounding_errors`` first."""
        return self.increase(F.sum(column)) + self.increase(F.sum(f"{column}_lost"))
