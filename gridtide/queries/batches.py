"""Queries for the batch jobs that build and maintain the hourly table."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.checks import check_hourly_table
from gridtide.operators.geography import grid_id_range
from gridtide.plans.activity_batch import run_activity_batch, run_clamped_batch
from gridtide.plans.hourly_table import add_accepted_files, refresh_dates, upsert_hours
from gridtide.plans.ingestion import route_deliveries
from gridtide.plans.usage_summary import summarize_usage
from gridtide.queries.inputs import (
    load_hourly_from_raw,
    load_cells,
    load_hourly,
    load_raw,
)
from gridtide.sinks.scratch import create_scratch_folder
from gridtide.sources.tables import load_table


def activity_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch and return one summary row per cell and hour, flagging whether the cell has geometry."""
    output_dir = create_scratch_folder(spark, "batch")
    return run_activity_batch(
        spark, load_raw(spark, data_dir), load_cells(spark, data_dir), output_dir
    ).table


def clamped_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient batch and return its summary. Negative measures are clamped to 0 and their rows are kept."""
    output_dir = create_scratch_folder(spark, "clamped")
    summary = run_clamped_batch(
        spark, load_raw(spark, data_dir), load_cells(spark, data_dir), output_dir
    ).table
    return summary.drop("geometry")


def usage_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status and summary metrics. Files with negative activity fail validation."""
    return summarize_usage(
        spark, load_raw(spark, data_dir), create_scratch_folder(spark, "usage")
    ).table


def hourly_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the unvalidated backfill, such as key uniqueness, hour alignment and grid ID range."""
    return check_hourly_table(
        load_table(spark, data_dir, "hourly_backfill"),
        *grid_id_range(load_cells(spark, data_dir))
    )


def date_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly history after overwriting the date partitions covered by the raw records."""
    table_dir = create_scratch_folder(spark, "hourly")
    refresh_dates(spark, load_hourly(spark, data_dir), table_dir)
    return refresh_dates(spark, load_hourly_from_raw(spark, data_dir), table_dir).table


def hourly_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date-partitioned history after upserting the raw records' hourly aggregates by key."""
    table_dir = create_scratch_folder(spark, "hourly")
    refresh_dates(spark, load_hourly(spark, data_dir), table_dir)
    return upsert_hours(spark, load_hourly_from_raw(spark, data_dir), table_dir).table


def incremental_hourly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly table from the raw records, then incrementally load the landing files that pass validation."""
    raw_zone_dir = create_scratch_folder(spark, "raw-zone")
    table_dir = create_scratch_folder(spark, "hourly")
    refresh_dates(spark, load_hourly_from_raw(spark, data_dir), table_dir)
    landing = load_table(spark, data_dir, "landing_lines")
    log = load_table(spark, data_dir, "ingestion_log")
    route_deliveries(
        spark,
        landing,
        raw_zone_dir,
        earlier_log=log,
        earlier_records=load_raw(spark, data_dir),
    )
    return add_accepted_files(spark, raw_zone_dir, table_dir).table
