"""Batch jobs that transform raw records into the clean record layer and the hourly table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridtide.concurrency import run_concurrently
from gridtide.errors import MissingInputError
from gridtide.functions.times import calendar_columns
from gridtide.operators.checks import require_unique_and_count, require
from gridtide.operators.cleaning import NegativePolicy, clean_records, rejected_records
from gridtide.operators.frames import alias_columns
from gridtide.operators.geography import deduplicate_cells
from gridtide.operators.rollups import daily_totals, hourly_summary
from gridtide.plans.clean_layer import add_clean_records
from gridtide.schema import DATE_COLUMN, HOURLY_KEY, MEASURES, TOTALS
from gridtide.sinks.releases import CSV_OPTIONS, JobResult, OutputFolder, Release
from gridtide.sources.daily_files import read_records, read_new_records
from gridtide.sources.maps import read_cells, read_map
from gridtide.sources.tables import Source

HOURLY_SUMMARY = "hourly_summary"
DAILY_TOTALS = "daily_totals"


def _read_nonempty_records(spark: SparkSession, records: Source) -> DataFrame:
    """Read the raw records and raise if there are none, so that an empty summary never overwrites a valid one."""
    raw = read_records(spark, records)
    if raw.isEmpty():
        raise MissingInputError("there are no daily records")
    return raw


def _write_daily_totals(release: Release, activity: DataFrame) -> DataFrame:
    """Upsert one row per date into the dashboard's single CSV file, preserving dates absent from ``activity``."""
    totals = daily_totals(activity)
    if existing_paths := release.locations(DAILY_TOTALS):
        existing = release.spark.read.options(**CSV_OPTIONS).csv(
            existing_paths, totals.schema
        )
        totals = totals.unionByName(
            existing.filter(
                ~F.col(DATE_COLUMN).isin(release.written_dates(HOURLY_SUMMARY))
            )
        )
    return release.write_csv(
        DAILY_TOTALS, totals.coalesce(1).sortWithinPartitions(DATE_COLUMN)
    )


def _update_activity_tables(
    release: Release, records: DataFrame, cells: DataFrame
) -> DataFrame:
    """Add records to the clean layer, then recompute, validate and return the summary for the affected dates."""
    geometry_flags = deduplicate_cells(cells).select(
        "grid_id", F.col("shape").isNotNull().alias("has_geometry")
    )
    observation = Observation()
    summary = release.write_dated(
        HOURLY_SUMMARY,
        hourly_summary(add_clean_records(release, records))
        .withColumns(calendar_columns("activity_date", "hour_of_day"))
        .join(geometry_flags, "grid_id", "left")
        .fillna(False, ["has_geometry"])
        .observe(observation, F.count("*").alias("rows")),
        replace=True,
    )
    written_counts, _ = run_concurrently(
        release.spark,
        lambda: require_unique_and_count(
            summary,
            HOURLY_KEY,
            HOURLY_SUMMARY,
            counting="grid_id",
            unmatched=~F.col("has_geometry"),
        ),
        lambda: _write_daily_totals(release, summary),
    )
    if release.written_dates(HOURLY_SUMMARY):
        require(
            written_counts["rows"] == observation.get["rows"],
            f"{HOURLY_SUMMARY} lost or gained rows while it was stored",
        )
    release.report(
        summary_rows=written_counts["rows"], unmatched_grids=written_counts["unmatched"]
    )
    return summary


def run_activity_batch(
    spark: SparkSession, records: Source, cell_map: Source, output: str
) -> JobResult:
    """Clean the daily files, aggregate by cell and hour, flag the cells that have geometry, and publish.

    Rows with a negative measure are rejected. The clean records, the hourly summary and the daily totals
    are published together, and only after the written summary passes validation.
    """
    raw = _read_nonempty_records(spark, records)
    cells = read_map(spark, cell_map)
    with OutputFolder(spark, output).release() as release:
        summary = _update_activity_tables(release, raw, cells)
    return release.result(summary)


def refresh_activity(
    spark: SparkSession,
    zone: str,
    cell_map: Source,
    output: str,
    earlier_records: Source | None = None,
) -> JobResult:
    """Incrementally refresh the activity batch's outputs, reading only new records from the raw zone.

    Only affected date partitions are rewritten, including those of late-arriving rows, and the outputs match a full
    rebuild. ``earlier_records`` are ingested on the first run only. Return the summary for the rewritten dates.
    """
    folder = OutputFolder(spark, output)
    cells = read_map(spark, cell_map)
    snapshot = folder.snapshot()
    checkpoint = snapshot.progress.get("zone", {})
    records, new_checkpoint = read_new_records(spark, zone, checkpoint)
    if earlier_records is not None and not checkpoint:
        backfill = read_records(spark, earlier_records)
        records = backfill if records is None else records.unionByName(backfill)
    if records is None and checkpoint:
        return JobResult(snapshot.read(HOURLY_SUMMARY).limit(0), {"dates": []})
    if records is None:
        raise MissingInputError("the raw zone holds no file")
    with folder.release(addition=bool(checkpoint)) as release:
        summary = _update_activity_tables(
            release,
            records if checkpoint else _read_nonempty_records(spark, records),
            cells,
        )
        release.progress["zone"] = new_checkpoint
        release.report(dates=release.written_dates(HOURLY_SUMMARY))
    return release.result(summary)


def run_clamped_batch(
    spark: SparkSession, records: Source, cell_map: Source, output: str
) -> JobResult:
    """Clamp negative measures to 0 instead of rejecting rows, and publish a date-partitioned summary with geometry."""
    raw = _read_nonempty_records(spark, records)
    cells = deduplicate_cells(read_cells(spark, cell_map))
    geometries = cells.select(
        "grid_id",
        F.col("coordinates").alias("geometry"),
        F.array_size("shape").alias("ring_points"),
    )
    calendar = calendar_columns("activity_date", "hour_of_day", "day_of_week")
    with OutputFolder(spark, output).release() as release:
        hourly = hourly_summary(add_clean_records(release, raw, "clamp"))
        enriched = hourly.select(
            *HOURLY_KEY, *alias_columns(calendar), *MEASURES, *TOTALS
        ).join(geometries, "grid_id", "left")
        summary = release.write_dated(HOURLY_SUMMARY, enriched)
    return release.result(summary)


def publish_clean_records(
    spark: SparkSession,
    records: Source,
    output: str,
    negatives: NegativePolicy = "reject",
) -> JobResult:
    """Publish only the clean record layer, partitioned by date."""
    raw = read_records(spark, records)
    with OutputFolder(spark, output).release() as release:
        clean = add_clean_records(release, raw, negatives)
    return release.result(clean)


def quarantine_records(spark: SparkSession, records: Source, output: str) -> JobResult:
    """Publish the rejected records unchanged, each with its rejection reason."""
    return OutputFolder(spark, output).publish(
        "rejected_activity", rejected_records(read_records(spark, records))
    )


def export_daily_totals(spark: SparkSession, records: Source, output: str) -> JobResult:
    """Publish only the network-wide daily totals, as a single CSV file for the dashboard."""
    clean = clean_records(read_records(spark, records))
    with OutputFolder(spark, output).release() as release:
        totals = _write_daily_totals(release, clean)
    return release.result(totals)
