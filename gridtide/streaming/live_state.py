"""Maintain one current-state row per cell for a live dashboard.

Each batch writes only the cells that it changed. Those changes are merged with the latest snapshot on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.measures import sum_columns
from gridtide.functions.times import hour_start
from gridtide.operators.ranking import top_n_per_group
from gridtide.sinks.batch_table import BatchTable
from gridtide.sinks.releases import JobResult
from gridtide.streaming.events import (
    MicroBatch,
    Feed,
    consume_feed,
    event_rejection_reason,
)

STATE_TABLE = "grid_state"
CHANGES = "grid_state_changes"

_STATE_SCHEMA = (
    "grid_id bigint, last_event_ts timestamp_ntz, current_hour timestamp_ntz, "
    "current_activity double, current_events bigint"
)


def _aggregate_latest_hours(partial_sums_df: DataFrame) -> DataFrame:
    """Merge the partial sums for each cell's latest hour. Events for earlier hours do not affect the result."""
    hourly_df = partial_sums_df.groupBy(
        "grid_id", hour_start("last_event_ts").alias("current_hour")
    ).agg(
        F.max("last_event_ts").alias("last_event_ts"),
        *sum_columns("current_activity", "current_events"),
    )
    latest_df = top_n_per_group(hourly_df, ["grid_id"], 1, F.desc("current_hour"))
    return latest_df.select(
        "grid_id", "last_event_ts", "current_hour", "current_activity", "current_events"
    )


def read_cell_state(spark: SparkSession, output: str) -> DataFrame:
    """Read each cell's latest event time and that hour's activity from the state written by ``track_cells``."""
    snapshot_table = BatchTable(spark, f"{output}/{STATE_TABLE}")
    changes_table = BatchTable(spark, f"{output}/{CHANGES}")
    snapshot_batch_id = snapshot_table.last_batch()
    changes_df = changes_table.read(
        _STATE_SCHEMA, range(snapshot_batch_id + 1, changes_table.last_batch() + 1)
    )
    return _aggregate_latest_hours(
        snapshot_table.read(_STATE_SCHEMA, [snapshot_batch_id]).unionByName(changes_df)
    )


def track_cells(
    spark: SparkSession,
    feed: Feed,
    output: str,
    every: str | None = None,
    compact_every: int = 120,
) -> JobResult:
    """Upsert changed cells after each batch and compact the changes into a snapshot every ``compact_every`` batches."""
    snapshot_table = BatchTable(spark, f"{output}/{STATE_TABLE}")
    changes_table = BatchTable(spark, f"{output}/{CHANGES}")

    def upsert(batch: MicroBatch) -> None:
        updates_df = batch.events.withColumn(
            "current_events", F.lit(1)
        ).withColumnsRenamed(
            {
                "cell_id": "grid_id",
                "event_ts": "last_event_ts",
                "amount": "current_activity",
            }
        )
        changes_table.append(batch.number, _aggregate_latest_hours(updates_df))
        if batch.number - snapshot_table.last_batch() >= compact_every:
            snapshot_table.append(batch.number, read_cell_state(spark, output))

    progress = consume_feed(
        spark,
        feed,
        output,
        STATE_TABLE,
        lambda state: event_rejection_reason(check_timing=True),
        upsert,
        every,
    )
    return JobResult(read_cell_state(spark, output), progress.report(), output)
