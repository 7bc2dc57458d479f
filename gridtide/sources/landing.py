"""Read unvalidated files from a landing folder as one row per line.

A delivery is a single file, identified by ``file_name`` and ``arrived_at`` (its modification time).
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide import filesystem
from gridtide.files import list_files
from gridtide.functions.times import from_epoch_micros, from_instant
from gridtide.operators.gate import is_daily_file
from gridtide.schema import DELIVERY_KEY
from gridtide.sinks.scratch import materialize
from gridtide.sources.tables import Source, find_table, input_file_name


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a landing folder, including their ``path`` and size in ``bytes``."""
    return list_files(spark, os.fspath(folder)).withColumn(
        "arrived_at", from_epoch_micros(F.col("millis") * 1000)
    )


def read_landing(
    spark: SparkSession,
    source: Source,
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read lines from a landing table or a landing folder's daily files; an empty file yields one null line.

    ``choose`` filters rows by delivery. For a folder, only the selected files are opened. A file may be split across
    tasks, so ``line_no`` is then a (block offset, position) struct, which preserves line order without a shuffle.
    """
    table_df = find_table(spark, source)
    if table_df is not None:
        return choose(table_df)
    deliveries_df = materialize(
        choose(list_deliveries(spark, source).filter(is_daily_file()))
    )
    paths = [
        filesystem.escape_glob(row.path)
        for row in deliveries_df.filter(F.col("bytes") > 0).collect()
    ]
    lines_df = spark.read.text(paths).select(
        input_file_name().alias("file_name"),
        from_instant("_metadata.file_modification_time").alias("arrived_at"),
        F.struct(
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("position"),
        ).alias("line_no"),
        F.col("value").alias("line_text"),
    )
    # Files that are empty or contain only a byte-order mark produce no lines, so add a placeholder row.
    return lines_df.unionByName(
        deliveries_df.filter(F.col("bytes") <= 3).select(*DELIVERY_KEY),
        allowMissingColumns=True,
    )
