"""Queries that clean, profile and validate the raw records."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators import profiling
from gridtide.plans.activity_batch import publish_clean_records, quarantine_records
from gridtide.plans.clean_layer import summarize_clean_layer, refresh_clean_layer
from gridtide.plans.quality import find_repeated_keys, reconcile_summaries
from gridtide.queries.inputs import load_clean, load_raw
from gridtide.sinks.scratch import create_scratch_folder


def clean_activity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cleaned records with canonical names, filled measures, totals and calendar columns."""
    return publish_clean_records(
        spark, load_raw(spark, data_dir), create_scratch_folder(spark, "clean")
    ).table


def rejected_activity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return records with a missing cell ID, an invalid timestamp or a negative measure."""
    return quarantine_records(
        spark, load_raw(spark, data_dir), create_scratch_folder(spark, "rejected")
    ).table


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's input, valid and rejected row counts, and its null counts per measure before filling."""
    return profiling.audit_files(load_raw(spark, data_dir))


def raw_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data profile of the unvalidated raw records."""
    return profiling.profile_records(load_raw(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of missing values in each raw column before nulls are filled."""
    return profiling.profile_nulls(load_raw(spark, data_dir))


def hourly_cadence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file has 24 hourly intervals per date and report any missing hours."""
    return profiling.check_cadence(load_raw(spark, data_dir))


def raw_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (time, cell, country) keys, distinguishing exact duplicates from conflicting records."""
    return find_repeated_keys(
        spark, load_raw(spark, data_dir), create_scratch_folder(spark, "repeats")
    ).table


def country_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the country-level records and distinct countries per cell and hour of day."""
    return profiling.count_country_records(load_raw(spark, data_dir))


def busiest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and cell of the highest-activity record in each file."""
    return profiling.get_peak_records_per_file(load_clean(spark, data_dir))


def approx_active_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of cells and cell-hours per country and day."""
    return profiling.estimate_distinct_cells(load_clean(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the strict and lenient summaries of the same records and return the mismatched cell-hours."""
    return reconcile_summaries(
        spark, load_raw(spark, data_dir), create_scratch_folder(spark, "reconciliation")
    ).table


def clean_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer in daily file batches and summarize it by date and source file."""
    return summarize_clean_layer(
        refresh_clean_layer(
            spark, load_raw(spark, data_dir), create_scratch_folder(spark, "clean")
        ).table
    )
