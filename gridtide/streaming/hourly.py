"""Hourly per-cell aggregates and alerts from live events.

Each batch stores its own partial sums. An hourly window closes once no more on-time events are expected for it. Its
partial sums are then merged and appended to the job's table exactly once, and never updated. Events for a closed
window are quarantined as ``hour_closed``. A job's result also includes the open windows, which are not written.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtide.functions.measures import sum_or_zero, sum_columns, total_columns
from gridtide.functions.times import hour_start, plus_hours
from gridtide.operators.alerts import DEFAULT_RULES, AlertRules, explode_alerts
from gridtide.schema import HOURLY_KEY, MEASURES, TABLE_SCHEMAS
from gridtide.sinks.batch_table import BatchTable
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sources.tables import Source, read_hourly
from gridtide.streaming.events import (
    ALLOWED_LATENESS_HOURS,
    MicroBatch,
    Feed,
    amount_for_measure,
    consume_feed,
    event_rejection_reason,
)

_HOURLY_AGGREGATE_SCHEMA = f"{TABLE_SCHEMAS['hourly_history']}, event_count bigint"


def _is_window_closed(ts_column: str, state: dict[str, Any]) -> Column:
    return (
        F.col(ts_column) < F.lit(state["open_from"]).cast("timestamp_ntz")
        if "open_from" in state
        else F.lit(False)
    )


def _run_hourly_aggregation(
    spark: SparkSession,
    feed: Feed,
    output: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> JobResult:
    """Aggregate events by cell and hour, apply ``transform`` and append newly closed windows to the table ``name``.

    The input to ``transform`` also includes the hour preceding those windows.
    """
    partial_sums_table = BatchTable(spark, f"{output}/{name}_partial_sums")
    output_table = BatchTable(spark, f"{output}/{name}")
    watermark_delay = timedelta(
        hours=ALLOWED_LATENESS_HOURS, minutes=feed.disorder_minutes
    )

    def aggregate_open_windows(state: dict[str, Any]) -> DataFrame:
        partial_sums_df = partial_sums_table.read(
            _HOURLY_AGGREGATE_SCHEMA,
            [batch_id for batch_id, _ in state.get("latest_by_batch", ())],
        )
        hourly_df = (
            partial_sums_df.groupBy(*HOURLY_KEY)
            .agg(*sum_columns(*MEASURES, "event_count"))
            .withColumns(total_columns())
        )
        return transform(hourly_df).filter(~_is_window_closed("ts", state))

    def get_rejection_reason(state: dict[str, Any]) -> Column:
        return F.coalesce(
            event_rejection_reason(check_timing=True),
            F.when(_is_window_closed("event_ts", state), "hour_closed"),
        )

    def write_batch(batch: MicroBatch) -> None:
        grouped = batch.events.groupBy(
            F.col("cell_id").alias("grid_id"), hour_start("event_ts").alias("ts")
        )
        measure_sums = (
            sum_or_zero(amount_for_measure(measure)).alias(measure)
            for measure in MEASURES
        )
        partial_sums_table.append(
            batch.number, grouped.agg(*measure_sums, F.count("*").alias("event_count"))
        )
        state = batch.notes
        watermark = (batch.latest - watermark_delay).replace(
            minute=0, second=0, microsecond=0
        )
        state.setdefault("latest_by_batch", []).append(
            (batch.number, str(batch.latest))
        )
        if str(watermark) > state.get("open_from", ""):
            pending_df = aggregate_open_windows(state)
            state["open_from"], retention_cutoff = str(watermark), str(
                watermark - timedelta(hours=1)
            )
            state["latest_by_batch"] = [
                entry
                for entry in state["latest_by_batch"]
                if entry[1] >= retention_cutoff
            ]
            output_table.append(
                batch.number, pending_df.filter(_is_window_closed("ts", state))
            )

    progress = consume_feed(
        spark, feed, output, name, get_rejection_reason, write_batch, every
    )
    open_windows_df = aggregate_open_windows(progress.notes)
    return JobResult(
        output_table.read(open_windows_df.schema).unionByName(open_windows_df),
        progress.report(),
        output,
    )


def summarize_hours(
    spark: SparkSession, feed: Feed, output: str, every: str | None = None
) -> JobResult:
    """Maintain the hourly per-cell summary, quarantining late, early and invalid events with a rejection reason."""

    def select_summary_columns(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.select(*HOURLY_KEY, *MEASURES, "total_activity", "event_count")

    return _run_hourly_aggregation(
        spark, feed, output, "hourly_summary", select_summary_columns, every
    )


def alert_against_baseline(
    spark: SparkSession,
    feed: Feed,
    history: Source,
    output: str,
    every: str | None = None,
    rules: AlertRules = DEFAULT_RULES,
) -> JobResult:
    """Raise high-activity and drop alerts by comparing hourly totals with each cell's historical median.

    The medians are stored on the job's first run and reused when it resumes.
    """
    baselines_folder = OutputFolder(spark, f"{output}/baselines")
    baselines_df = baselines_folder.find("baselines")
    if baselines_df is None:
        median = F.median("total_activity").alias("baseline_activity")
        baselines_df = baselines_folder.publish(
            "baselines", read_hourly(spark, history).groupBy("grid_id").agg(median)
        ).table

    def build_baseline_alerts(hourly_df: DataFrame) -> DataFrame:
        comparison_df = hourly_df.withColumnRenamed(
            "total_activity", "current_activity"
        ).join(baselines_df, "grid_id")
        alert_conditions = rules.against_baseline(
            F.col("current_activity"), F.col("baseline_activity")
        )
        alerts_df = explode_alerts(comparison_df, alert_conditions)
        return alerts_df.select(
            *HOURLY_KEY, "alert_type", "current_activity", "baseline_activity"
        )

    return _run_hourly_aggregation(
        spark, feed, output, "baseline_alerts", build_baseline_alerts, every
    )


def alert_on_spikes(
    spark: SparkSession,
    feed: Feed,
    output: str,
    every: str | None = None,
    rules: AlertRules = DEFAULT_RULES,
) -> JobResult:
    """Raise an alert when a cell's hourly total spikes relative to the previous hour."""

    def build_spike_alerts(hourly_df: DataFrame) -> DataFrame:
        cell_window = Window.partitionBy("grid_id").orderBy("ts")
        is_consecutive = F.lag("ts").over(cell_window) == plus_hours(F.col("ts"), -1)
        previous_activity = F.when(
            is_consecutive, F.lag("total_activity").over(cell_window)
        )
        comparison_df = hourly_df.withColumns(
            {
                "current_activity": F.col("total_activity"),
                "previous_activity": previous_activity,
            }
        )
        alert_conditions = rules.against_previous(
            F.col("current_activity"), F.col("previous_activity")
        )
        alerts_df = explode_alerts(comparison_df, alert_conditions)
        return alerts_df.select(
            *HOURLY_KEY, "alert_type", "current_activity", "previous_activity"
        )

    return _run_hourly_aggregation(
        spark, feed, output, "spike_alerts", build_spike_alerts, every
    )
