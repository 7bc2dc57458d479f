"""Helpers for transforming DataFrames and collecting scalar aggregates."""

import operator
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.times import date_of, time_literal
from gridtide.schema import DATE_COLUMN, LAST_DATE


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def single_row(spark: SparkSession, /, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame of constants."""
    return spark.range(0, 1, numPartitions=1).select(*alias_columns(columns))


def with_computed(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse the
    same text repeatedly. A generator that yields exactly one row blocks that predicate pushdown.
    """
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))


def figures(rows: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Evaluate aggregates over a whole table in one pass and return them as a dict."""
    return rows.agg(*alias_columns(aggregates)).first().asDict()


def latest_time(hourly: DataFrame, time_col: str = "ts") -> datetime | None:
    """Return the table's latest timestamp, or None if it is empty. Wall-clock time is not used.

    For a date-partitioned table, only the last partition is scanned unless a filter has left it empty.
    """
    last_date = DATE_COLUMN in hourly.columns and hourly.schema[
        DATE_COLUMN
    ].metadata.get(LAST_DATE)
    latest_ts = (
        last_date
        and figures(
            hourly.filter(F.col(DATE_COLUMN) >= last_date), latest=F.max(time_col)
        )["latest"]
    )
    return latest_ts or figures(hourly, latest=F.max(time_col))["latest"]


def filter_time_range(
    rows: DataFrame, start: Column | None, end: Column | None, time_col: str = "ts"
) -> DataFrame:
    """Return rows from ``start`` to ``end`` inclusive, pruning date partitions. None means unbounded."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            rows = rows.filter(compare(F.col(time_col), bound))
            if DATE_COLUMN in rows.columns:
                rows = rows.filter(compare(F.col(DATE_COLUMN), bound.cast("date")))
    return rows


def filter_at_time(rows: DataFrame, timestamp: Column) -> DataFrame:
    """Return rows at exactly ``timestamp``, pruning other date partitions."""
    pruned_df = (
        rows.filter(F.col(DATE_COLUMN) == timestamp.cast("date"))
        if DATE_COLUMN in rows.columns
        else rows
    )
    return pruned_df.filter(F.col("ts") == timestamp)


def filter_after(
    rows: DataFrame, cutoff: datetime | None, time_col: str = "ts"
) -> DataFrame:
    """Return rows strictly after ``cutoff``, or all rows if it is None."""
    if cutoff is None:
        return rows
    return filter_time_range(rows, time_literal(cutoff), None, time_col).filter(
        F.col(time_col) > time_literal(cutoff)
    )


def filter_dates(rows: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return rows on the given dates. Without date partitions, the date range is pushed down to the scan."""
    if not dates:
        return rows.limit(0)
    date_col = F.col(DATE_COLUMN) if DATE_COLUMN in rows.columns else date_of("ts")
    return rows.filter(
        date_col.between(min(dates), max(dates)) & date_col.isin(list(dates))
    )


def distinct_dates(rows: DataFrame, date_col: Column) -> list[date]:
    """Collect the sorted distinct dates. Their cardinality is low enough to use them as filter literals."""
    return sorted(
        value for value, in rows.select(date_col).dropna().distinct().collect()
    )


def fill_missing_labels(
    counts: DataFrame, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Return a row for each of ``labels``. Missing labels get 0 for counts and null for other columns."""
    labels_df = single_row(counts.sparkSession, labels=F.lit(list(labels))).select(
        F.explode("labels").alias(label_col)
    )
    count_columns = [name for name, dtype in counts.dtypes if dtype == "bigint"]
    return labels_df.join(counts, label_col, "left").fillna(0, count_columns)
