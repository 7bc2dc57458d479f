"""Repartitioning and salting helpers for large tables and skewed keys."""

from math import ceil
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.session import get_shuffle_partitions
from gridtide.sinks.scratch import materialize

# Target row count per task for chained window functions. It does not affect results.
ROWS_PER_TASK = 500_000
# Number of hash buckets used to count keys whose cardinality is too high to count individually.
KEY_BUCKETS = 4096


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` for windows over ``keys``, scaling the partition count with the row count.

    Each sort in a chain of windows buffers all of its task's rows. Spark sizes tasks by compressed shuffle
    bytes, a small fraction of the in-memory size, and never exceeds the session's partition count. This triggers
    a count, so pass a materialized table.
    """
    num_tasks = ceil(rows.count() / ROWS_PER_TASK)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores * ceil(num_tasks / cores), *keys)
        if num_tasks > 1
        else rows
    )


def repartition_excluding_hot_keys(
    rows: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the non-skewed rows, repartitioned by key into bounded partitions, and the hot-key rows unchanged.

    A key is hot if its hash bucket exceeds the median size by over a fifth of ``ROWS_PER_TASK``. Detection takes one
    pass over the keys in constant memory. If there are no hot keys, the second DataFrame scans no data.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(KEY_BUCKETS)
    )
    is_hot = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > median_size + ROWS_PER_TASK / 5
        ]
    )
    num_tasks = max(
        ceil(sum(bucket_sizes.values()) / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.filter(~is_hot).repartition(num_tasks, *keys), rows.filter(is_hot)


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that would fill over half a shuffle partition, with their salt counts in ``_salts``.

    At most two keys per shuffle partition can be that frequent, so the result is safe to broadcast.
    """
    rows_per_salt = rows.count() // (2 * get_shuffle_partitions(rows.sparkSession)) + 1
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).cast("int").alias("_salts")
    )
    return F.broadcast(materialize(salt_counts.filter(F.col("_salts") > 1)))


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | list[str],
    spread_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    one_per_key: bool = False,
) -> DataFrame:
    """Run an inner or left join, salting hot values of the first join key to mitigate skew in ``rows``.

    Hot-key rows are salted by a hash of ``spread_by``, and only hot-key rows in ``lookup`` are replicated. Unless
    ``hot`` is provided, detecting hot keys scans ``rows`` two more times, so pass a materialized table.
    ``one_per_key`` deduplicates ``lookup`` on the join keys, reusing the join's shuffle.
    """
    key, *other_keys = [keys] if isinstance(keys, str) else keys
    hot = find_hot_keys(rows, key) if hot is None else hot
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot, key, "left").withColumn("_salt", salt).drop("_salts")

    salted_rows = add_salt(rows, F.pmod(F.hash(spread_by), num_salts))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_keys = [key, *other_keys, "_salt"]
    return salted_rows.join(
        salted_lookup.dropDuplicates(salted_keys) if one_per_key else salted_lookup,
        salted_keys,
        how,
    ).drop("_salt")


def partition_by_range(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Materialize ``rows`` in roughly equal range partitions on ``order_cols``, with the partition ID in ``range``.

    A global running aggregate can then be computed as a window within each range plus an offset from earlier ranges.
    """
    return materialize(
        rows.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id())
    )
