"""Data quality checks that run as standalone jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridtide.functions.measures import sum_or_zero, sum_columns, total_columns
from gridtide.functions.times import hour_start
from gridtide.operators.checks import check_hourly_table, require
from gridtide.operators.cleaning import clean_records
from gridtide.operators.features import count_leaks
from gridtide.operators.frames import figures
from gridtide.operators.geography import grid_id_range
from gridtide.operators.profiling import find_duplicate_record_keys
from gridtide.operators.reconciliation import compare_by_key, compare_totals
from gridtide.schema import HOURLY_KEY, MEASURES
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sinks.scratch import materialize
from gridtide.sources.daily_files import read_records
from gridtide.sources.maps import read_map
from gridtide.sources.tables import Source, read_hourly

_COMPARED_MEASURES = {
    "sms": "total_sms",
    "calls": "total_calls",
    "total": "total_activity",
}


def find_repeated_keys(spark: SparkSession, records: Source, output: str) -> JobResult:
    """Report whether timestamp, cell and country uniquely identify a raw record, and publish any duplicate keys."""
    duplicate_keys = find_duplicate_record_keys(read_records(spark, records))
    with OutputFolder(spark, output).release() as release:
        written_df = release.write_table("repeated_keys", duplicate_keys)
        duplicate_count = written_df.count()
        release.report(
            key_is_unique=duplicate_count == 0, repeated_keys=duplicate_count
        )
    return release.result(written_df)


def verify_hourly_table(
    spark: SparkSession, hourly: Source, cell_map: Source
) -> JobResult:
    """Fail unless an hourly table has unique, hour-aligned keys, grid IDs in the map's range and valid measures."""
    checks = materialize(
        check_hourly_table(
            read_hourly(spark, hourly), *grid_id_range(read_map(spark, cell_map))
        )
    )
    failure_counts = {row.invariant: row.failing_rows for row in checks.collect()}
    require(
        not any(failure_counts.values()),
        f"rows that break an invariant of the hourly table: {failure_counts}",
    )
    return JobResult(checks, failure_counts)


def reconcile_summaries(
    spark: SparkSession, records: Source, output: str, name_contains: str | None = None
) -> JobResult:
    """Compare the strict and lenient summaries by key and return the mismatches.

    Side a (strict) rejects rows with a negative measure and keeps exact timestamps. Side b (lenient) clamps
    negative measures to 0 and truncates timestamps to the hour. ``name_contains`` filters by source file name,
    for example to compare a single day.
    """
    raw_df = read_records(spark, records)
    if name_contains is not None:
        raw_df = raw_df.filter(F.col("source_file").contains(name_contains))

    # Aggregate rows with a negative measure separately so that both summaries come from a single scan.
    flagged_df = clean_records(raw_df, negatives="keep").withColumn(
        "negative", F.least(*MEASURES) < 0
    )
    clamped_df = flagged_df.withColumns(
        {name: F.greatest(name, F.lit(0.0)) for name in MEASURES}
    ).withColumns(total_columns())
    renamed_df = clamped_df.withColumnsRenamed(
        {total: name for name, total in _COMPARED_MEASURES.items()}
    )
    aggregated_df = materialize(
        renamed_df.groupBy(*HOURLY_KEY, "negative").agg(
            *sum_columns(*_COMPARED_MEASURES)
        )
    )
    strict_df = aggregated_df.filter(~F.col("negative")).drop("negative")
    lenient_df = aggregated_df.groupBy("grid_id", hour_start("ts").alias("ts")).agg(
        *sum_columns(*_COMPARED_MEASURES)
    )
    with OutputFolder(spark, output).release() as release:
        comparison = release.write_table(
            "comparison",
            compare_by_key(strict_df, lenient_df, HOURLY_KEY, list(_COMPARED_MEASURES)),
        )
        release.report(**compare_totals(comparison, list(_COMPARED_MEASURES)))
    return release.result(comparison.filter(F.col("status") != "equal"))


def check_feature_leakage(
    spark: SparkSession, hourly: Source, output: str
) -> JobResult:
    """Perturb the later half of the history and fail if any feature in the earlier half changes."""
    leak_counts = count_leaks(read_hourly(spark, hourly))
    with OutputFolder(spark, output).release() as release:
        written_df = release.write_table("leakage_check", leak_counts)
        change_counts = figures(
            written_df,
            **{name: sum_or_zero(name) for name in ("changed_before", "changed_after")},
        )
        release.report(**change_counts)
        require(
            change_counts["changed_before"] == 0,
            f"the features of {change_counts['changed_before']} rows see the future",
        )
    return release.result(written_df)
