"""The live event feed: a directory of Parquet files with one row per event, written roughly in arrival order.

Spark's built-in deduplication silently drops rows older than the watermark, so each micro-batch is instead
deduplicated against the stored IDs of events received in the same time range. However late a file arrives, each of
its events is either processed or quarantined with a rejection reason, exactly once.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from gridtide import filesystem
from gridtide.concurrency import run_concurrently
from gridtide.errors import MissingInputError
from gridtide.functions.labels import first_label, is_true
from gridtide.functions.measures import is_missing
from gridtide.functions.times import date_of, plus_hours
from gridtide.schema import MEASURES, TABLE_SCHEMAS
from gridtide.session import get_shuffle_partitions
from gridtide.sinks.batch_table import BatchTable
from gridtide.streaming.runner import checkpoint_path, run_streams

logger = logging.getLogger(__name__)

ALLOWED_LATENESS_HOURS = 2
REFUSED_EVENTS = "refused_events"
# Coalesce small batches into a few tasks to avoid writing one small file per shuffle partition.
MIN_EVENTS_PER_TASK = 50_000
# Used to estimate a batch's row count from its file size. Deliberately low, which favors more, smaller tasks.
MIN_BYTES_PER_EVENT = 4
# The kind of event that counts towards each measure.
EVENT_KIND_BY_MEASURE = dict(
    zip(MEASURES, ("sms_in", "sms_out", "call_in", "call_out", "internet"), strict=True)
)


@dataclass(frozen=True)
class Feed:
    """Event source settings: input directory, maximum files per batch, and grace period for out-of-order files."""

    folder: str
    files_per_batch: int | None = None
    disorder_minutes: int = 10

    def read(self, spark: SparkSession) -> DataFrame:
        if not filesystem.exists(spark, str(self.folder)):
            raise MissingInputError(f"{self.folder} does not exist")
        reader = spark.readStream.schema(TABLE_SCHEMAS["live_events"])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(str(self.folder))


@dataclass
class StreamProgress:
    """A job's cumulative metrics across batches and restarts. ``notes`` holds the state carried between batches."""

    batches: int = 0
    input_rows: int = 0
    redelivered: int = 0
    used: int = 0
    refused: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def report(self) -> dict[str, Any]:
        return {name: value for name, value in asdict(self).items() if name != "notes"}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's valid, deduplicated events, their maximum ``event_ts``, and the job state (``notes``)."""

    number: int
    events: DataFrame
    latest: datetime
    notes: dict[str, Any]


def event_rejection_reason(check_timing: bool) -> Column:
    """Return an event's rejection reason, or null if valid. Timing depends on its own timestamps, never its batch."""
    rejection_rules = {
        "missing_cell": F.col("cell_id").isNull(),
        "missing_time": F.col("event_ts").isNull(),
        "bad_amount": is_missing("amount") | (F.col("amount") < 0),
        "unknown_kind": ~is_true(F.col("kind").isin(*EVENT_KIND_BY_MEASURE.values())),
    }
    if check_timing:
        rejection_rules["early"] = F.col("received_at") < F.col("event_ts")
        rejection_rules["late"] = F.col("received_at") > plus_hours(
            F.col("event_ts"), ALLOWED_LATENESS_HOURS
        )
    return first_label(rejection_rules)


def amount_for_measure(measure: str) -> Column:
    """Return the event's amount if it counts towards ``measure``, otherwise null."""
    return F.when(F.col("kind") == EVENT_KIND_BY_MEASURE[measure], F.col("amount"))


def _estimate_task_count(df: DataFrame) -> int:
    """Estimate an upper bound on a batch's task count from plan statistics, without scanning the data."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return min(
        size_bytes // (MIN_BYTES_PER_EVENT * MIN_EVENTS_PER_TASK) + 1,
        get_shuffle_partitions(df.sparkSession),
    )


def _track_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach a row count observation to ``df``. The count is ``exact`` unless a completed task was re-executed."""
    # The lower 33 bits of monotonically_increasing_id() start at 0 in each partition.
    partition_start = F.when(F.col("position") % 2**33 == 0, F.col("position"))
    is_exact = F.count(partition_start) == F.array_size(F.collect_set(partition_start))
    indexed_df = df.withColumn("position", F.monotonically_increasing_id())
    return indexed_df.observe(
        observation, F.count("*").alias("rows"), is_exact.alias("exact")
    ).drop("position")


def _tally(events_df: DataFrame) -> list[Row]:
    """Collect the event count, ``received_at`` range and latest valid ``event_ts`` per arrival date and reason."""
    grouped = events_df.groupBy(
        date_of("received_at").cast("string").alias("day"), "reason"
    )
    return grouped.agg(
        F.count("*").alias("events"),
        F.min("received_at").cast("string").alias("first"),
        F.max("received_at").cast("string").alias("last"),
        F.max(F.when(F.isnull("reason"), F.col("event_ts"))).alias("latest"),
    ).collect()


@dataclass(frozen=True)
class _EventDeduplicationState:
    """Stores each batch's event IDs and a per-date index of the ``received_at`` range that each batch covers.

    Duplicates share the same ``received_at``, so a batch is only checked against batches with an overlapping range.
    """

    spark: SparkSession
    folder: str

    @property
    def ids(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/ids")

    def overlapping(
        self, batch_id: int, day: str, min_ts: str, max_ts: str
    ) -> list[int]:
        """Record a batch's time range for one date and return the IDs of earlier batches that overlap it."""
        path = f"{self.folder}/{day}.json"
        ranges = (
            filesystem.read_json(self.spark, path)
            if filesystem.exists(self.spark, path)
            else []
        )
        earlier_ranges = [entry for entry in ranges if entry[0] < batch_id]
        filesystem.write_file_atomically(
            self.spark, path, json.dumps([*earlier_ranges, [batch_id, min_ts, max_ts]])
        )
        return [
            earlier_id
            for earlier_id, start, end in earlier_ranges
            if start <= max_ts and min_ts <= end
        ]

    def known_ids(self, batch_id: int, stats: list[Row]) -> DataFrame | None:
        """Record a batch's time ranges and return the event IDs of earlier overlapping batches, if any, else None."""
        overlapping_batches = set()
        for day in {row.day for row in stats}:
            bounds = [
                str(bound)
                for row in stats
                if row.day == day
                for bound in (row.first, row.last)
            ]
            overlapping_batches.update(
                self.overlapping(batch_id, str(day), min(bounds), max(bounds))
            )
        return (
            self.ids.read("event_id bigint", sorted(overlapping_batches))
            if overlapping_batches
            else None
        )


def consume_feed(
    spark: SparkSession,
    feed: Feed,
    output: str,
    name: str,
    get_rejection_reason: Callable[[dict[str, Any]], Column],
    write_batch: Callable[[MicroBatch], None],
    every: str | None = None,
) -> StreamProgress:
    """Deduplicate a feed, quarantine rejected events and pass the valid ones to ``write_batch``.

    ``get_rejection_reason`` builds the rejection reason column from the job state. Spark replays an uncommitted
    batch with the same files, so ``write_batch`` should write to a ``BatchTable`` to stay idempotent.
    """
    checkpoint = checkpoint_path(output, name)
    dedup_state = _EventDeduplicationState(spark, f"{checkpoint}/seen")
    quarantine_table = BatchTable(spark, f"{output}/{REFUSED_EVENTS}")

    def get_progress_path(batch_id: int) -> str:
        return f"{checkpoint}/progress/{batch_id:012d}.json"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = (
            StreamProgress(
                **filesystem.read_json(spark, get_progress_path(batch_id - 1))
            )
            if batch_id
            else StreamProgress()
        )
        # Scan the batch's files only once. Time ranges and counts are computed from the events persisted here.
        observation = Observation()
        distinct_df = (
            _track_row_count(batch_df, observation)
            .distinct()
            .coalesce(_estimate_task_count(batch_df))
        )
        incoming_df = new_df = distinct_df.withColumn(
            "reason", get_rejection_reason(progress.notes)
        ).persist()
        try:
            stats = _tally(incoming_df)
            input_rows = (
                observation.get["rows"]
                if stats and observation.get["exact"]
                else batch_df.count()
            )
            num_partitions = input_rows // MIN_EVENTS_PER_TASK + 1
            if (known_ids_df := dedup_state.known_ids(batch_id, stats)) is not None:
                new_df = (
                    incoming_df.join(known_ids_df, "event_id", "left_anti")
                    .coalesce(num_partitions)
                    .persist()
                )
                stats = _tally(new_df)
                incoming_df.unpersist()
            rejected_counts = sum(
                (Counter({row.reason: row.events}) for row in stats), Counter()
            )
            valid_count = rejected_counts.pop(None, 0)
            events_df = new_df.coalesce(num_partitions)
            writes = [
                partial(dedup_state.ids.append, batch_id, events_df.select("event_id"))
            ]
            if rejected_counts:
                writes.append(
                    partial(
                        quarantine_table.append,
                        batch_id,
                        events_df.dropna(subset="reason"),
                    )
                )
            if valid_count:
                valid_df = events_df.filter(F.isnull("reason")).drop("reason")
                max_event_ts = max(row.latest for row in stats if row.reason is None)
                writes.append(
                    partial(
                        write_batch,
                        MicroBatch(batch_id, valid_df, max_event_ts, progress.notes),
                    )
                )
            run_concurrently(spark, *writes)
        finally:
            new_df.unpersist()
            incoming_df.unpersist()
        progress.batches += 1
        progress.input_rows += input_rows
        progress.redelivered += input_rows - valid_count - rejected_counts.total()
        progress.used += valid_count
        progress.refused = dict(rejected_counts + Counter(progress.refused))
        filesystem.write_file_atomically(
            spark, get_progress_path(batch_id), json.dumps(asdict(progress))
        )
        logger.info("%s: %s", name, progress.report())

    run_streams(
        [
            feed.read(spark)
            .writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(process_batch)
        ],
        every,
    )
    latest_progress_path = filesystem.last_match(
        spark, f"{checkpoint}/progress/[0-9]*.json"
    )
    return (
        StreamProgress(**filesystem.read_json(spark, latest_progress_path))
        if latest_progress_path
        else StreamProgress()
    )
