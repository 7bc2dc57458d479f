"""Top-N ranking and consecutive row numbering without a single-partition sort of the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _validate_limit(limit: int) -> None:
    if limit < 1:
        raise ValueError(f"a top list needs a limit of at least 1, not {limit}")


def top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a 1-based ``rank``.

    Each task keeps only its local top rows, and ranks are assigned after the global limit.
    """
    _validate_limit(limit)
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], limit: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group is never sent to one task in full.
    """
    _validate_limit(limit)
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank") <= limit)


def with_row_numbers(
    df: DataFrame, output_col: str, bucket: Column, key: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after`` + 1, ordered by ``bucket`` and then a unique ``key``.

    Buckets are numbered in parallel. Only one count per bucket goes through a single task, so choose a
    bucket with bounded cardinality, such as a date or a hash modulo a constant.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    preceding_count = F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("_bucket")
        .count()
        .select("_bucket", preceding_count.alias("_offset"))
    )
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    # An inner join would push a null filter down to one side only, preventing Spark from reusing the shared input.
    numbered_df = bucketed_df.withColumn("_position", position).join(
        offsets_df, "_bucket", "left"
    )
    return numbered_df.select(
        (F.col("_offset") + F.col("_position") + after).alias(output_col), *df.columns
    )
