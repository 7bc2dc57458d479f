"""Data quality checks that jobs run before publishing."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.errors import DataQualityError
from gridtide.functions.measures import is_finite, sum_or_zero, sum_columns
from gridtide.functions.times import hour_start
from gridtide.operators.frames import figures
from gridtide.schema import HOURLY_KEY, MEASURES


def require(condition: bool, message: str) -> None:
    if not condition:
        raise DataQualityError(message)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def require_unique_and_count(
    rows: DataFrame,
    keys: Sequence[str],
    table_name: str,
    counting: str | None = None,
    **conditions: Column,
) -> dict[str, int]:
    """Check key uniqueness, then return the total row count (``rows``) and the count matching each condition.

    Raises ``DataQualityError`` with an example key if there are duplicates. If ``counting`` names a key column, each
    condition counts the distinct values of that column instead of rows.
    """
    integer_keys = [
        name
        for name, dtype in rows.dtypes
        if name in keys and dtype in ("int", "bigint")
    ]
    bitmap_key = (
        "grid_id"
        if "grid_id" in integer_keys and counting in (None, "grid_id")
        else None
    )
    # Pack 64 consecutive cell ids into one bitmap per group. Counts stay exact, with far fewer groups to shuffle.
    bit_index = (
        F.coalesce(F.col(bitmap_key).bitwiseAND(63).cast("int"), F.lit(0))
        if bitmap_key
        else F.lit(0)
    )
    bitmask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    is_countable = F.col(counting).isNotNull() if counting else F.lit(True)
    groups = rows.groupBy(
        *(F.shiftright(key, 6).alias(key) if key == bitmap_key else key for key in keys)
    ).agg(
        F.count("*").alias("rows"),
        F.bit_count(F.bit_or(bitmask)).alias("keys"),
        *(
            F.bit_or(F.when(condition & is_countable, bitmask)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    if counting:
        merged_bitmaps = (F.bit_or(name).alias(name) for name in conditions)
        groups = groups.groupBy(counting).agg(
            *sum_columns("rows", "keys"), *merged_bitmaps
        )
    count_exprs = {name: sum_or_zero(F.bit_count(name)) for name in conditions}
    counts = figures(
        groups, rows=sum_or_zero("rows"), keys=sum_or_zero("keys"), **count_exprs
    )
    if (distinct_count := counts.pop("keys")) != counts["rows"]:
        example = find_duplicate_keys(rows, keys).first().asDict()
        raise DataQualityError(
            f"{table_name} has {counts['rows']} rows for {distinct_count} keys, such as {example}"
        )
    return counts


def require_unique(rows: DataFrame, keys: Sequence[str], table_name: str) -> int:
    """Raise ``DataQualityError`` on duplicate keys; otherwise return the row count."""
    return require_unique_and_count(rows, keys, table_name)["rows"]


def check_hourly_table(
    hourly: DataFrame, min_grid_id: int | None, max_grid_id: int | None
) -> DataFrame:
    """Validate an hourly table, returning one row per invariant with its ``failing_rows`` count and ``passed`` flag."""
    is_invalid = reduce(
        or_, (~is_finite(name) | (F.col(name) < 0) for name in MEASURES)
    )
    per_key = hourly.groupBy(*HOURLY_KEY).agg(
        F.count("*").alias("rows"), F.count_if(is_invalid).alias("bad_measures")
    )
    row_count = F.col("rows")
    violations = {
        "keys_present": F.when(
            F.col("grid_id").isNull() | F.col("ts").isNull(), row_count
        ),
        "keys_unique": row_count - 1,
        "times_on_the_hour": F.when(F.col("ts") != hour_start("ts"), row_count),
        "ids_in_map_range": F.when(
            ~F.col("grid_id").between(min_grid_id, max_grid_id), row_count
        ),
        "measures_valid": F.col("bad_measures"),
    }
    counts = per_key.agg(
        *(sum_or_zero(count).alias(name) for name, count in violations.items())
    )
    checks = counts.unpivot([], list(violations), "invariant", "failing_rows")
    return checks.withColumn("passed", F.col("failing_rows") == 0)
