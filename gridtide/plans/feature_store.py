"""Publish the feature table, append to it incrementally, and serve each cell's latest features."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.operators.checks import require
from gridtide.operators.examples import feature_table_with_outcomes
from gridtide.operators.features import (
    LOOKBACK_HOURS,
    feature_table,
    latest_features,
    non_finite_counts,
)
from gridtide.operators.frames import filter_after, figures, latest_time
from gridtide.operators.serving import lookup_cell_details
from gridtide.operators.star_schema import cell_rows
from gridtide.schema import DATE_COLUMN
from gridtide.sinks.releases import JobResult, OutputFolder, Release
from gridtide.sources.maps import read_cells
from gridtide.sources.tables import Source, read_hourly, read_table

FEATURE_TABLE = "features"
SERVED_FEATURES = "grid_features"
FEATURE_TIMESTAMP_COLUMN = "feature_timestamp"


def _report_invalid_features(release: Release, features: DataFrame) -> list[str]:
    """Report the row count and the number of null or infinite values per feature; return the affected features."""
    counts = figures(features, rows=F.count("*"), **non_finite_counts())
    release.report(rows=counts.pop("rows"), unusable_values=counts)
    return [name for name, count in counts.items() if count]


def build_features(
    spark: SparkSession, hourly: Source, output: str, with_outcomes: bool = False
) -> JobResult:
    """Publish the six trailing-window features for every cell and hour.

    ``with_outcomes`` also stores the next hour's timestamp and total, which avoids a join during training.
    """
    hourly_df = read_hourly(spark, hourly)
    features = (
        feature_table_with_outcomes(hourly_df)
        if with_outcomes
        else feature_table(hourly_df)
    )
    with OutputFolder(spark, output).release() as release:
        written_df = release.write_dated(
            FEATURE_TABLE, features, FEATURE_TIMESTAMP_COLUMN
        )
        _report_invalid_features(release, written_df)
    return release.result(written_df)


def append_features(
    spark: SparkSession, history: Source, arrived: Source, output: str
) -> JobResult:
    """Append features for incoming hourly rows newer than the history, reading only the last week of history.

    Rows already in the feature table are skipped. Return all stored features newer than the history,
    which match a full rebuild filtered to the same rows.
    """
    folder = OutputFolder(spark, output)
    history_df = read_hourly(spark, history)
    history_end = latest_time(history_df)
    lookback_df = filter_after(
        history_df, history_end and history_end - timedelta(hours=LOOKBACK_HOURS)
    ).drop(DATE_COLUMN)
    hourly_df = lookback_df.unionByName(
        filter_after(read_hourly(spark, arrived), history_end).drop(DATE_COLUMN)
    )
    new_df = filter_after(
        feature_table(hourly_df), history_end, FEATURE_TIMESTAMP_COLUMN
    )
    if (existing_df := folder.find(FEATURE_TABLE)) is not None:
        new_df = new_df.join(
            filter_after(existing_df, history_end, FEATURE_TIMESTAMP_COLUMN),
            ["grid_id", FEATURE_TIMESTAMP_COLUMN],
            "left_anti",
        )
    with folder.release(addition=True) as release:
        _report_invalid_features(
            release,
            release.write_dated(FEATURE_TABLE, new_df, FEATURE_TIMESTAMP_COLUMN),
        )
    return release.result(
        filter_after(
            release.read(FEATURE_TABLE), history_end, FEATURE_TIMESTAMP_COLUMN
        ).drop(DATE_COLUMN)
    )


def publish_newest_features(
    spark: SparkSession, hourly: Source, output: str
) -> JobResult:
    """Publish the serving table with one row per cell, or fail with an error listing the missing features."""
    hourly_df = read_hourly(spark, hourly)
    with OutputFolder(spark, output).release() as release:
        written_df = release.write_table(
            SERVED_FEATURES, latest_features(hourly_df, latest_time(hourly_df))
        )
        missing_features = _report_invalid_features(release, written_df)
        require(
            not missing_features, f"missing features: {', '.join(missing_features)}"
        )
    return release.result(written_df)


def look_up_profiles(
    spark: SparkSession, lookups: Source, cell_map: Source, features: Source
) -> DataFrame:
    """Look up each requested cell's location and features using the published serving table, without reading history."""
    cells = cell_rows(read_cells(spark, cell_map))
    return lookup_cell_details(
        read_table(spark, lookups), cells, read_table(spark, features)
    )
