"""The clean record layer, partitioned by date."""

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridtide.functions.measures import sum_columns
from gridtide.functions.parsing import parse_time
from gridtide.operators.cleaning import (
    NegativePolicy,
    clean_records,
    is_clean,
    null_counts,
    with_parsed_time,
)
from gridtide.operators.frames import alias_columns, filter_dates
from gridtide.schema import DATE_COLUMN
from gridtide.sinks.releases import JobResult, OutputFolder, Release
from gridtide.sinks.scratch import materialize
from gridtide.sources.daily_files import list_daily_file_names, read_records
from gridtide.sources.tables import Source, find_table

CLEAN_RECORDS = "clean_activity"
APPLIED_FILES = "applied_files"


def add_clean_records(
    release: Release, records: DataFrame, negative_policy: NegativePolicy = "reject"
) -> DataFrame:
    """Rewrite the affected date partitions with both new and existing records, and return their full contents.

    Input metrics are observed during the write, so the input is read and parsed only once.
    """
    existing = release.find(CLEAN_RECORDS)
    null_metrics = null_counts()
    observation = Observation()
    metrics = {
        "input_rows": F.count("*"),
        "clean_rows": F.count_if(is_clean(negative_policy)),
        **null_metrics,
    }
    observed = with_parsed_time(records).observe(observation, *alias_columns(metrics))
    clean = release.write_dated(
        CLEAN_RECORDS,
        clean_records(observed, negative_policy),
        replace=True,
        regroup=False,
    )
    if existing is not None:
        retained_records = filter_dates(existing, release.written_dates(CLEAN_RECORDS))
        clean = release.write_dated(
            CLEAN_RECORDS, retained_records, replace=True, regroup=False
        )
    counts = observation.get
    release.report(
        **counts,
        rejected_rows=counts["input_rows"] - counts["clean_rows"],
        nulls_handled=sum(counts[name] for name in null_metrics),
    )
    return clean


def source_file_date() -> Column:
    """Parse the date suffix of ``source_file``, returning null if it is missing or invalid."""
    date_str = F.regexp_extract("source_file", r"(\d{4}-\d\d-\d\d)\.csv\z", 1)
    return parse_time(F.concat(date_str, F.lit(" 00:00:00"))).cast("date")


def refresh_clean_layer(spark: SparkSession, records: Source, output: str) -> JobResult:
    """Incrementally load unprocessed files from a table or a folder of daily files, in one release per file date.

    Undated files are loaded first. Late-arriving rows go to their event date's partition. Each release publishes its
    file names together with its records, so reruns and restarts are idempotent. Return the full clean layer.
    """
    raw = read_records(spark, records)
    folder = OutputFolder(spark, output)
    file_listing = (
        None
        if find_table(spark, records) is not None
        else list_daily_file_names(spark, os.fspath(records))
    )
    file_names = (
        raw.select("source_file").distinct()
        if file_listing is None
        else file_listing.toDF("source_file")
    )
    if (applied_files := folder.find(APPLIED_FILES)) is not None:
        file_names = file_names.join(applied_files, "source_file", "left_anti")
    pending_files = materialize(file_names.withColumn("file_day", source_file_date()))
    dates_by_file_day = {}
    for (day,) in (
        pending_files.select("file_day").distinct().orderBy("file_day").collect()
    ):
        batch_files = pending_files.filter(F.col("file_day").eqNullSafe(day))
        with folder.release(addition=True) as release:
            # Each day has one file per area. Filtering on their names as literals lets Spark prune all other files.
            batch_file_names = [
                row.source_file
                for row in release.write_table(APPLIED_FILES, batch_files).collect()
            ]
            add_clean_records(
                release, raw.filter(F.col("source_file").isin(batch_file_names))
            )
            dates_by_file_day[str(day)] = release.written_dates(CLEAN_RECORDS)
    layer = folder.find(CLEAN_RECORDS)
    return JobResult(
        clean_records(raw) if layer is None else layer,
        {"dates_by_file_day": dates_by_file_day},
        folder.path,
    )


def summarize_clean_layer(layer: DataFrame) -> DataFrame:
    """Return record count, cell count and activity per date and source file, with each partition's latest file date."""
    file_stats = layer.groupBy(DATE_COLUMN, "source_file").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("grid_id").alias("grids"),
        *sum_columns("total_activity"),
    )
    last_refresh = (
        F.max(source_file_date())
        .over(Window.partitionBy(DATE_COLUMN))
        .alias("last_refresh_day")
    )
    return file_stats.select(
        *file_stats.columns[:2],
        source_file_date().alias("file_day"),
        *file_stats.columns[2:],
        last_refresh,
    )
