"""Strict usage summary, in which each source file passes or fails validation independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.concurrency import run_concurrently
from gridtide.functions.measures import sum_columns, total_columns
from gridtide.functions.times import hour_start
from gridtide.operators.cleaning import (
    filled_measures,
    has_keys,
    has_negative,
    with_parsed_time,
)
from gridtide.operators.rollups import USAGE_COLUMNS, daily_totals, grid_totals
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sinks.scratch import materialize
from gridtide.sources.daily_files import read_records_by_name
from gridtide.sources.tables import Source

_COUNT_COLUMNS = ("dropped_rows", "negative_rows", "total_records")


def _sum_per_cell_hour(records: DataFrame) -> DataFrame:
    """Aggregate usage and row counts by file, cell and hour. Rows missing a key form one null-key group per file."""
    return (
        with_parsed_time(records)
        .withColumns(filled_measures())
        .withColumns(total_columns())
        .groupBy(
            "source_file",
            F.when(has_keys(), F.col("cellid")).alias("grid_id"),
            F.when(has_keys(), hour_start("ts")).alias("hour"),
        )
        .agg(
            F.count_if(~has_keys()).alias("dropped_rows"),
            F.count_if(has_keys() & has_negative()).alias("negative_rows"),
            F.count_if(has_keys()).alias("total_records"),
            *sum_columns(*USAGE_COLUMNS),
        )
        .withColumnRenamed("hour", "ts")
    )


def _validate_and_summarize_files(cell_hours: DataFrame) -> DataFrame:
    """Return the validation status and summary metrics per file. The metrics are null for FAILED files."""
    total_activity = F.when(F.col("grid_id").isNotNull(), F.col("total_activity"))
    file_stats = cell_hours.groupBy("source_file").agg(
        *sum_columns(*_COUNT_COLUMNS),
        F.count_distinct("grid_id").alias("distinct_grids"),
        F.max(total_activity).alias("max_total_activity"),
        F.avg(total_activity).alias("avg_total_activity"),
        F.min(total_activity).alias("min_total_activity"),
    )
    is_valid = F.col("negative_rows") == 0
    metric_columns = (
        "total_records",
        "distinct_grids",
        "max_total_activity",
        "avg_total_activity",
        "min_total_activity",
    )
    return file_stats.select(
        "source_file",
        F.when(is_valid, "OK").otherwise("FAILED").alias("status"),
        "dropped_rows",
        "negative_rows",
        *(F.when(is_valid, F.col(name)).alias(name) for name in metric_columns),
    )


def summarize_usage(spark: SparkSession, records: Source, output: str) -> JobResult:
    """Export daily, per-cell and cell-hour CSV summaries of each file that has no negative activity.

    Rows without a cell ID or a valid timestamp are dropped and counted. A file with a negative measure is
    marked FAILED and excluded from all exports. The result has one row of summary metrics per file.
    """
    cell_hours = materialize(_sum_per_cell_hour(read_records_by_name(spark, records)))
    with OutputFolder(spark, output).release() as release:
        file_stats = release.write_table(
            "file_figures", _validate_and_summarize_files(cell_hours)
        )
        valid_files = file_stats.filter(F.col("status") == "OK")
        export_df = cell_hours.filter(F.col("grid_id").isNotNull()).join(
            valid_files, "source_file", "left_semi"
        )
        run_concurrently(
            spark,
            lambda: release.write_csv(
                "grid_summary", grid_totals(export_df, "source_file")
            ),
            lambda: release.write_csv(
                "daily_summary", daily_totals(export_df, "source_file")
            ),
            lambda: release.write_csv(
                "grid_hour_summary", export_df.drop(*_COUNT_COLUMNS)
            ),
        )
    return release.result(file_stats)
