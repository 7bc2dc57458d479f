"""Incrementally update a stored hourly table without rewriting its full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.labels import first_label
from gridtide.functions.times import date_of
from gridtide.operators.checks import require_unique
from gridtide.operators.cleaning import clean_records
from gridtide.operators.frames import distinct_dates, filter_dates
from gridtide.operators.rollups import hourly_summary
from gridtide.schema import DATE_COLUMN, HOURLY_KEY, MEASURES
from gridtide.sinks.releases import MAIN_TABLE, JobResult, OutputFolder, Release
from gridtide.sinks.scratch import materialize
from gridtide.sources.daily_files import read_new_records
from gridtide.sources.tables import Source, read_hourly

_STORED_COLUMNS = (*HOURLY_KEY, *MEASURES)


def _overwrite_date_partitions(release: Release, df: DataFrame) -> DataFrame:
    written_df = release.write_dated(MAIN_TABLE, df, replace=True)
    release.report(dates=release.written_dates(MAIN_TABLE))
    return written_df


def _read_affected_partitions(release: Release, new_df: DataFrame) -> DataFrame:
    """Return the existing rows for the dates present in ``new_df``."""
    existing_df = release.find(MAIN_TABLE)
    return (
        new_df.limit(0)
        if existing_df is None
        else filter_dates(existing_df, distinct_dates(new_df, date_of("ts"))).select(
            *_STORED_COLUMNS
        )
    )


def refresh_dates(spark: SparkSession, hourly: Source, table: str) -> JobResult:
    """Overwrite each date partition present in the new hourly rows, leaving other partitions untouched.

    The first call creates the table. Return the updated table with a ``refreshed`` flag.
    """
    with OutputFolder(spark, table).release(addition=True) as release:
        _overwrite_date_partitions(
            release, read_hourly(spark, hourly).select(*_STORED_COLUMNS)
        )
    refreshed = F.col(DATE_COLUMN).isin(release.figures["dates"]).alias("refreshed")
    return release.result(
        release.read(MAIN_TABLE).select(*HOURLY_KEY, DATE_COLUMN, *MEASURES, refreshed)
    )


def _merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def nest_measures(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(*HOURLY_KEY, F.struct(*MEASURES).alias(struct_name))

    action = first_label(
        {"kept": F.col("new").isNull(), "inserted": F.col("old").isNull()}, "updated"
    )
    return (
        nest_measures(existing_df, "old")
        .join(nest_measures(new_df, "new"), list(HOURLY_KEY), "full")
        .withColumn("winner", F.coalesce("new", "old"))
        .select(*HOURLY_KEY, "winner.*", action.alias("action"))
    )


def upsert_hours(spark: SparkSession, hourly: Source, table: str) -> JobResult:
    """Upsert new and restated rows by cell and hour; incoming measures replace the existing ones.

    Only the affected date partitions are read and rewritten, and they are published atomically after a
    duplicate key check. Return the updated table with each row's ``action``.
    """
    new_df = materialize(read_hourly(spark, hourly).select(*_STORED_COLUMNS))
    with OutputFolder(spark, table).release(addition=True) as release:
        merged_df = _overwrite_date_partitions(
            release, _merge(_read_affected_partitions(release, new_df), new_df)
        )
        require_unique(merged_df, HOURLY_KEY, "the merged hourly table")
    action = F.when(
        F.col(DATE_COLUMN).isin(release.figures["dates"]), F.col("action")
    ).otherwise("kept")
    return release.result(
        release.read(MAIN_TABLE).select(*_STORED_COLUMNS, action.alias("action"))
    )


def add_accepted_files(spark: SparkSession, zone: str, table: str) -> JobResult:
    """Load raw zone activity added since the last call: validated files, directly added files and live records.

    Measures are additive, so late-arriving records are added to their event hour and the table matches a full
    rebuild from the zone. Only the new files and the affected date partitions are read, each exactly once.
    A table tracks a single raw zone.
    """
    with OutputFolder(spark, table).release(addition=True) as release:
        records, release.progress["zone"] = read_new_records(
            spark, zone, release.progress.get("zone", {})
        )
        release.report(dates=[])
        if records is not None:
            new_df = materialize(
                hourly_summary(clean_records(records)).select(*_STORED_COLUMNS)
            )
            _overwrite_date_partitions(
                release,
                hourly_summary(
                    _read_affected_partitions(release, new_df).unionByName(new_df)
                ).select(*_STORED_COLUMNS),
            )
    return release.result(
        release.read(MAIN_TABLE).select(*_STORED_COLUMNS, DATE_COLUMN)
    )
