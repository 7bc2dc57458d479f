"""Queries for file ingestion, validation and pipeline health."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridtide.errors import GridtideError
from gridtide.operators.frames import latest_time
from gridtide.operators.health import area_states, audit_ingestion
from gridtide.plans.daily_run import UnhealthyRunError, run_day
from gridtide.plans.ingestion import read_unchecked_records, route_deliveries
from gridtide.plans.retention import plan_retention
from gridtide.plans.run_status import publish_run_statuses, view_statuses
from gridtide.sinks.scratch import create_scratch_folder
from gridtide.sources.tables import load_table


def landing_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route landing files, returning one row per delivery with its status and first validation error."""
    landing = load_table(spark, data_dir, "landing_lines")
    log = load_table(spark, data_dir, "ingestion_log")
    log_entries = route_deliveries(
        spark, landing, create_scratch_folder(spark, "raw-zone"), earlier_log=log
    ).table
    return log_entries.withColumnRenamed("filename", "file_name").select(
        "file_name", "arrived_at", "status", "fault", "fault_rows", "row_count"
    )


def typed_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse unvalidated daily files into typed records, setting unparseable fields to null."""
    return read_unchecked_records(spark, load_table(spark, data_dir, "landing_lines"))


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion attempts, acceptance time and quarantined row count for each file name."""
    return audit_ingestion(load_table(spark, data_dir, "ingestion_log"))


def end_to_end_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from the landing files to the warehouse and return its status row.

    Missing or invalid data produces an unhealthy status. Unexpected task failures are re-raised because
    they do not indicate a data quality problem.
    """
    try:
        result = run_day(
            spark,
            landing=load_table(spark, data_dir, "landing_lines"),
            cell_map=load_table(spark, data_dir, "grid_cells"),
            workspace=create_scratch_folder(spark, "day"),
            run_id=1,
            earlier_log=load_table(spark, data_dir, "ingestion_log"),
            earlier_records=load_table(spark, data_dir, "raw_activity"),
        )
    except UnhealthyRunError as exc:
        if not isinstance(exc.__cause__, GridtideError | None):
            raise
        result = exc.result
    return result.table.drop("run_id", "run_ts", "task_states", "error").fillna(0)


def run_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's health record: input, rejected and published row counts, and any failure reasons."""
    runs = load_table(spark, data_dir, "job_runs")
    log = load_table(spark, data_dir, "ingestion_log")
    return publish_run_statuses(
        spark, runs, log, create_scratch_folder(spark, "status")
    ).table.drop("task_states", "as_of")


def area_health_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current data health state of each area: HEALTHY, DEGRADED or FAILED."""
    runs = load_table(spark, data_dir, "job_runs")
    log = load_table(spark, data_dir, "ingestion_log")
    return area_states(runs, log, load_table(spark, data_dir, "grid_cells"))


def run_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's latest stored status and its freshness as of the last run, or an unhealthy default."""
    runs = load_table(spark, data_dir, "job_runs")
    status_dir = create_scratch_folder(spark, "status")
    publish_run_statuses(
        spark, runs, load_table(spark, data_dir, "ingestion_log"), status_dir
    )
    return view_statuses(
        spark,
        status_dir,
        load_table(spark, data_dir, "grid_cells"),
        latest_time(runs, "run_ts"),
    )


def zone_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored item's retention action (keep, archive or delete) as of 60 days after the last log entry."""
    log, runs, landing = (
        load_table(spark, data_dir, name)
        for name in ("ingestion_log", "job_runs", "landing_lines")
    )
    last_processed_at = latest_time(log, "processed_at")
    as_of = last_processed_at and last_processed_at + timedelta(days=60)
    return plan_retention(
        spark, log, runs, landing, create_scratch_folder(spark, "retention"), as_of
    ).table
