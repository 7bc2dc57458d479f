"""Distributed exact quantiles for inputs of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. Here the values stay
distributed: each pass builds a histogram of bounded size and finds the bin containing a target rank, and the
next pass refines only that bin. Millions of values take two passes, and no input takes more than five.
Passes after the second read a materialized copy of the target bins, unless those contain most of the values.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.measures import is_finite
from gridtide.operators.frames import alias_columns, single_row
from gridtide.sinks.scratch import materialize, short_lived_tables

_BINS_PER_DOUBLING = 512
_MIN_EXPONENT = -1075
BINS_PER_PASS = 65_536
SUMMARY_COLUMNS = ("value_count", "mean", "stddev", "min_value", "max_value")


def _log_bin(value: Column) -> Column:
    """Return an order-preserving logarithmic bin (band), without needing the value range in advance."""
    magnitude = F.floor((F.log2(F.abs(value)) - _MIN_EXPONENT) * _BINS_PER_DOUBLING)
    # log2(0) is null. A non-nullable band also keeps joins from re-evaluating the expression for a null check.
    return F.coalesce(
        F.when(value > 0, magnitude).otherwise(-magnitude).cast("int"), F.lit(0)
    )


def _histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    bin_key: Column,
    partition_keys: Sequence[str],
    **more: Column,
) -> DataFrame:
    """Return each bin's size and value range, the cumulative count ``before`` it and its partition's ``total`` count."""
    ordered_window = Window.partitionBy(*partition_keys).orderBy("low")
    bins_df = values_df.groupBy(*keys, bin_key).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *alias_columns(more),
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins_df.withColumns(
        {
            "before": F.sum("size").over(ordered_window) - F.col("size"),
            "total": F.sum("size").over(full_window),
        }
    )


def _histogram_with_summary(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the band histogram with each group's ``SUMMARY_COLUMNS``, combining within-band and between-band variance."""
    bands_df = _histogram(
        values_df,
        by,
        F.col("band"),
        by,
        band_sum=F.sum("value"),
        band_variance=F.var_pop("value"),
    )
    group_window = Window.partitionBy(*by)
    size = F.col("size")
    total = F.col("total")
    sum_of_squares = size * (
        F.col("band_variance") + (F.col("band_sum") / size - F.col("mean")) ** 2
    )
    return bands_df.withColumn(
        "mean", F.sum("band_sum").over(group_window) / total
    ).withColumns(
        {
            "value_count": total,
            "stddev": F.sqrt(
                F.try_divide(F.sum(sum_of_squares).over(group_window), total - 1)
            ),
            "min_value": F.min("low").over(group_window),
            "max_value": F.max("high").over(group_window),
        }
    )


def _find_rank_bins(histogram_df: DataFrame, keep_cols: Sequence[str]) -> pa.Table:
    """Find each target ``rank``'s bin and its rank within it. A bin's first and last ranks resolve to its min and max."""
    rank = F.col("rank") - F.col("before")
    size = F.col("size")
    resolved_value = F.when(rank == 0, F.col("low")).when(
        rank == size - 1, F.col("high")
    )
    bounds = {
        "rank": F.when(resolved_value.isNull(), rank).otherwise(0),
        "low": F.coalesce(resolved_value, "low"),
        "high": F.coalesce(resolved_value, "high"),
    }
    return (
        histogram_df.filter((rank >= 0) & (rank < size))
        .select(*keep_cols, size, "total", *alias_columns(bounds))
        .toArrow()
    )


def _should_materialize(pending: pa.Table, quantile_count: int, bins: int) -> bool:
    """Check whether any pending bin is too large for one pass and they hold at most about half the values combined."""
    avg_bin_share = pc.sum(pending["size"]).as_py() / pc.sum(pending["total"]).as_py()
    return (
        pc.max(pending["size"]).as_py() > bins and quantile_count * avg_bin_share <= 0.5
    )


def _order_statistics(
    values_df: DataFrame,
    probabilities: Sequence[float],
    by: Sequence[str],
    bins: int,
    summary: Sequence[str],
) -> pa.Table:
    """Return the values (``low``) at the floor (``side`` 0) and ceiling (``side`` 1) of each quantile's position."""
    spark = values_df.sparkSession
    band_keys = [*by, "band"]
    parent_keys = [*by, "parent"]
    keep_cols = [*band_keys, "probability", "side", "fraction", *summary]
    position = F.col("probability") * (F.col("total") - 1)
    rank_bins = _find_rank_bins(
        (
            _histogram_with_summary(values_df, by)
            if summary
            else _histogram(values_df, by, F.col("band"), by)
        )
        .withColumn(
            "probability",
            F.explode(F.lit([float(probability) for probability in probabilities])),
        )
        .withColumn("fraction", position - F.floor(position))
        .select(
            "*",
            F.posexplode(F.array(F.floor(position), F.ceil(position))).alias(
                "side", "rank"
            ),
        ),
        keep_cols,
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    sub_bin = F.when(F.col("size") <= bins, value).otherwise(
        F.floor((value - low) / (high - low) * bins)
    )
    is_pending = pc.field("low") < pc.field("high")
    has_keys = reduce(and_, (pc.field(key).is_valid() for key in band_keys))
    # Filtering leaves empty chunks, and Spark drops any rows of an Arrow table that follow two empty chunks.
    while (pending := rank_bins.filter(is_pending).combine_chunks()).num_rows:
        pending_bins_df = spark.createDataFrame(
            pending.group_by([*band_keys, "low", "high", "size"]).aggregate([])
        )
        values_df = values_df.filter(
            value.between(
                pc.min(pending["low"]).as_py(), pc.max(pending["high"]).as_py()
            )
        )
        if _should_materialize(pending, len(probabilities), bins):
            join_condition = [
                *(values_df[key] == pending_bins_df[key] for key in band_keys),
                value.between(low, high),
            ]
            values_df = materialize(
                values_df.join(pending_bins_df, join_condition, "left_semi")
            )
        binned_df = (
            values_df.join(pending_bins_df, band_keys)
            .filter(value.between(low, high))
            .withColumn("parent", low)
        )
        ranks_df = spark.createDataFrame(pending).select(
            *keep_cols, "rank", low.alias("parent")
        )
        refined = _find_rank_bins(
            _histogram(binned_df, parent_keys, sub_bin.alias("bin"), parent_keys).join(
                ranks_df, parent_keys
            ),
            keep_cols,
        )
        # Groups with a null key match nothing in the join, so drop their resolved sides too to avoid incomplete pairs.
        rank_bins = pa.concat_tables(
            [rank_bins.filter(~is_pending & has_keys), refined],
            promote_options="default",
        )
    return rank_bins


def exact_quantiles(
    rows: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    bins: int = BINS_PER_PASS,
    summary: Sequence[str] = (),
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` of a column's finite values, per group and ``probability``.

    ``rows`` is scanned more than once and must be deterministic, so materialize sums first. Two rows per group and
    probability are collected between passes, so use low-cardinality ``by`` keys such as dates or names, not cells.
    ``summary`` adds any of the group statistics in ``SUMMARY_COLUMNS`` without an extra pass.
    """
    values_df = rows.filter(is_finite(column)).select(
        *by, F.col(column).cast("double").alias("value")
    )
    with short_lived_tables(rows.sparkSession):
        order_stats = _order_statistics(
            values_df.withColumn("band", _log_bin(F.col("value"))),
            probabilities,
            by,
            bins,
            summary,
        )
    output_cols = [*by, "probability", *summary]
    bounds = order_stats.group_by([*output_cols, "fraction"]).aggregate(
        [("low", "min"), ("low", "max")]
    )
    lower, upper, fraction = (
        bounds[name].to_numpy() for name in ("low_min", "low_max", "fraction")
    )
    quantiles = bounds.select(output_cols).append_column(
        "quantile", [lower + (upper - lower) * fraction]
    )
    return rows.sparkSession.createDataFrame(quantiles)


def exact_quantile(rows: DataFrame, column: str, probability: float) -> float | None:
    """Return a single quantile of a column, or None if it has no finite values."""
    row = exact_quantiles(rows, column, [probability]).first()
    return row and row["quantile"]


def describe_columns(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Summarize each column, named in ``label``: finite and invalid counts, mean, stddev, min, max and exact quartiles."""
    materialized_df = materialize(
        rows.select(*(F.col(name).cast("double") for name in columns))
    )
    # Append a constant, always finite column to get the row count in the same pass.
    values_df = materialized_df.select(
        F.posexplode(F.array(*columns, F.lit(0.0))).alias("column", "value")
    )
    quartiles = {0.25: "p25", 0.5: "p50", 0.75: "p75"}
    column_stats = [{"value_count": 0} for _ in range(len(columns) + 1)]
    for row in exact_quantiles(
        values_df, "value", list(quartiles), by=["column"], summary=SUMMARY_COLUMNS
    ).collect():
        column_stats[row.column] |= row.asDict() | {
            quartiles[row.probability]: row.quantile
        }
    row_count = column_stats.pop()["value_count"]
    stat_names = ("mean", "stddev", "min_value", *quartiles.values(), "max_value")

    def to_struct(name: str, stats: dict[str, float | None]) -> Column:
        return F.struct(
            F.lit(name).alias(label),
            F.lit(stats["value_count"]).cast("bigint").alias("value_count"),
            F.lit(row_count - stats["value_count"]).cast("bigint").alias("bad_count"),
            *(
                F.lit(stats.get(stat_name)).cast("double").alias(stat_name)
                for stat_name in stat_names
            ),
        )

    return single_row(
        rows.sparkSession, columns=F.array(*map(to_struct, columns, column_stats))
    ).select(F.inline("columns"))
