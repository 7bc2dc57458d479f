"""Queries that run the streaming jobs to completion over stored input."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.queries.inputs import load_hourly
from gridtide.sinks.scratch import create_scratch_folder
from gridtide.sources.tables import load_table, table_path
from gridtide.streaming.backfill import feed_from_table
from gridtide.streaming.events import Feed
from gridtide.streaming.hourly import (
    alert_against_baseline,
    alert_on_spikes,
    summarize_hours,
)
from gridtide.streaming.live_state import track_cells
from gridtide.streaming.raw_zone import land_events, split_arriving_files


def _load_feed(spark: SparkSession, data_dir: str) -> Feed:
    return feed_from_table(load_table(spark, data_dir, "live_events"))


def stream_raw_file_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that the stream routed to the clean and rejected tables, per file."""
    return split_arriving_files(
        spark,
        table_path(data_dir, "raw_activity"),
        create_scratch_folder(spark, "split"),
    ).table


def stream_events_to_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest live events into the raw zone and return their totals by hour, cell and country."""
    return land_events(
        spark, _load_feed(spark, data_dir), create_scratch_folder(spark, "raw-zone")
    ).table


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live events by cell and hour, excluding events that arrived more than two hours late."""
    return summarize_hours(
        spark, _load_feed(spark, data_dir), create_scratch_folder(spark, "live-hours")
    ).table


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate high-activity and drop alerts by comparing live activity with each cell's historical median."""
    output_dir = create_scratch_folder(spark, "live-alerts")
    return alert_against_baseline(
        spark, _load_feed(spark, data_dir), load_hourly(spark, data_dir), output_dir
    ).table


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts when a cell's live activity rises by more than 50% hour over hour."""
    return alert_on_spikes(
        spark, _load_feed(spark, data_dir), create_scratch_folder(spark, "live-spikes")
    ).table


def stream_live_grid_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's latest event time and its activity in that hour."""
    return track_cells(
        spark, _load_feed(spark, data_dir), create_scratch_folder(spark, "live-state")
    ).table
