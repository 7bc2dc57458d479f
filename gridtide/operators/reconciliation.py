"""Reconcile two aggregations of the same data to detect discrepancies caused by a change of method."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.labels import first_label
from gridtide.functions.measures import sum_or_zero, sum_columns
from gridtide.operators.frames import figures

DECIMALS = 5


def _differ(a: Column, b: Column) -> Column:
    # Short-circuit on exact equality, because rounding a double is much slower.
    return ~a.eqNullSafe(b) & ~F.round(a, DECIMALS).eqNullSafe(F.round(b, DECIMALS))


def compare_by_key(
    a_df: DataFrame, b_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Full outer join both sides' measures on ``keys`` and add a ``status``: only_a, only_b, differs or equal."""

    def prepare_side(df: DataFrame, suffix: str) -> DataFrame:
        suffixed_cols = (F.col(name).alias(f"{name}_{suffix}") for name in measures)
        return df.select(*keys, *suffixed_cols, F.lit(True).alias(f"in_{suffix}"))

    status_conditions = {
        "only_a": F.col("in_b").isNull(),
        "only_b": F.col("in_a").isNull(),
        "differs": reduce(
            or_, (_differ(F.col(f"{name}_a"), F.col(f"{name}_b")) for name in measures)
        ),
    }
    measure_cols = [f"{name}_{suffix}" for name in measures for suffix in "ab"]
    joined_df = prepare_side(a_df, "a").join(
        prepare_side(b_df, "b"), list(keys), "full"
    )
    return joined_df.select(
        *keys, first_label(status_conditions, "equal").alias("status"), *measure_cols
    )


def compare_totals(
    comparison_df: DataFrame, measures: Sequence[str]
) -> dict[str, bool]:
    """Check whether both sides of a comparison match on the distinct cell count and on each grand total."""
    per_cell_df = comparison_df.groupBy("grid_id").agg(
        F.bool_or(F.col("status") != "only_b").alias("in_a"),
        F.bool_or(F.col("status") != "only_a").alias("in_b"),
        *sum_columns(*(f"{name}_{suffix}" for name in measures for suffix in "ab")),
    )
    return figures(
        per_cell_df,
        distinct_grids_agree=F.count_if("in_a") == F.count_if("in_b"),
        **{
            f"{name}_agrees": ~_differ(
                sum_or_zero(f"{name}_a"), sum_or_zero(f"{name}_b")
            )
            for name in measures
        },
    )
