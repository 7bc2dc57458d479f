"""Tests that streaming results are consistent across batch boundaries and restarts."""

import threading
import time
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.streaming import DataStreamWriter

from gridtide.queries.catalog import sql_definition
from gridtide.queries.inputs import load_hourly
from gridtide.sources.daily_files import read_records
from gridtide.sources.tables import load_table
from gridtide.streaming.backfill import feed_from_table
from gridtide.streaming.events import Feed, _track_row_count, _tally
from gridtide.streaming.hourly import (
    alert_against_baseline,
    alert_on_spikes,
    summarize_hours,
)
from gridtide.streaming.live_state import track_cells
from gridtide.streaming.raw_zone import land_events, split_arriving_files
from tests.builders import (
    VALID_LINE,
    arrow_table,
    at,
    with_read_counter,
    daily_file_name,
    read_file_contents,
    hourly_table,
    collect_sorted_rows,
    write_daily_file,
)
from tests.comparison import assert_same_rows, connect


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return Feed(str(tmp_path / "feed"))


def write_events_to_feed(feed: Feed, events) -> None:
    pq.write_table(events, Path(feed.folder) / f"{time.time_ns()}.parquet")


def event(
    event_id: int,
    event_hour: float,
    received_hour: float,
    amount: float = 1.0,
    kind: str = "internet",
) -> tuple:
    return event_id, at(event_hour), at(received_hour), 1, 214, kind, amount


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


STREAMING_JOBS = {
    "stream_events_to_raw_zone": lambda spark, feed, history, output_dir: land_events(
        spark, feed, output_dir
    ),
    "stream_hourly_summary": lambda spark, feed, history, output_dir: summarize_hours(
        spark, feed, output_dir
    ),
    "stream_baseline_alerts": alert_against_baseline,
    "stream_spike_alerts": lambda spark, feed, history, output_dir: alert_on_spikes(
        spark, feed, output_dir
    ),
    "stream_live_grid_state": lambda spark, feed, history, output_dir: track_cells(
        spark, feed, output_dir
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_after_restarts_and_crashes(
    spark, awkward_tables, feed, tmp_path, name
):
    events = pq.read_table(f"{awkward_tables}/live_events.parquet").sort_by(
        "received_at"
    )
    history = load_hourly(spark, awkward_tables)
    output_dir = tmp_path / "my out"
    # The slices overlap, so some events are also redelivered after a restart.
    for start, length in ((0, 500), (450, 400), (800, None)):
        if start == 800:
            delete_last_commit(output_dir)
        write_events_to_feed(feed, events.slice(start, length))
        result = STREAMING_JOBS[name](spark, feed, history, str(output_dir))
    assert_same_rows(
        result.table.toArrow(),
        connect(awkward_tables).sql(sql_definition(name)).to_arrow_table(),
    )


def test_small_batches_lose_no_events_and_are_all_reported(
    spark, awkward_tables, tmp_path, settings
):
    settings({"spark.sql.streaming.numRecentProgressUpdates": "2"})
    feed = feed_from_table(
        load_table(spark, awkward_tables, "live_events"), min_batches=7
    )
    result = summarize_hours(spark, feed, str(tmp_path))
    assert (result.report["batches"], result.report["input_rows"]) == (
        7,
        spark.read.parquet(feed.folder).count(),
    )
    assert "hour_closed" not in result.report["refused"]
    expected = (
        connect(awkward_tables)
        .sql(sql_definition("stream_hourly_summary"))
        .to_arrow_table()
    )
    assert_same_rows(result.table.toArrow(), expected)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_file_loses_no_events(spark, feed, tmp_path, name):
    first_batch = [event(1, 0.5, 0.5), event(2, 12, 12), event(3, 1, 1, -1.0)]
    late_batch = [
        *first_batch,
        event(4, 11.8, 11.8),
        event(5, 0.6, 0.6),
        event(5, 0.6, 0.6),
        event(6, 1, 1, -1.0),
    ]
    for events in (first_batch, [event(7, 12.1, 12.1)], late_batch, late_batch):
        write_events_to_feed(feed, arrow_table("live_events", events))
        result = STREAMING_JOBS[name](
            spark, feed, hourly_table(spark, {1: [9.0]}), str(tmp_path / "out")
        )

    closes_windows = name not in ("stream_events_to_raw_zone", "stream_live_grid_state")
    rejected = [
        (3, "bad_amount"),
        *[(5, "hour_closed")] * closes_windows,
        (6, "bad_amount"),
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / "refused_events")),
            "event_id",
            "reason",
        )
        == rejected
    )
    expected_counts = {
        "batches": 4,
        "input_rows": 18,
        "redelivered": 11,
        "used": 7 - len(rejected),
    }
    assert result.report == expected_counts | {
        "refused": Counter(reason for _, reason in rejected)
    }
    expected_amounts_by_job = {
        "stream_events_to_raw_zone": ("internet", [1.0, 2.0, 2.0]),
        "stream_hourly_summary": ("total_activity", [1.0, 1.0, 2.0]),
        "stream_baseline_alerts": ("current_activity", [1.0, 1.0, 2.0]),
    }
    column, expected = expected_amounts_by_job.get(name, ("current_activity", [2.0]))
    assert [
        amount for (amount,) in collect_sorted_rows(result.table, column)
    ] == expected


def test_each_batch_is_read_once_and_leaves_nothing_cached(
    spark, feed, tmp_path, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    original_foreach_batch = DataStreamWriter.foreachBatch

    def counting_foreach_batch(writer, handler):
        return original_foreach_batch(
            writer,
            lambda df, batch_id: handler(with_read_counter(df, read_counter), batch_id),
        )

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", counting_foreach_batch)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    for events in (
        [event(1, 0, 0), event(2, 1, 1, -1.0)],
        [event(1, 0, 0), event(3, 1, 1)],
        [event(4, 9, 9)],
    ):
        write_events_to_feed(feed, arrow_table("live_events", events))
        result = alert_against_baseline(
            spark, feed, hourly_table(spark, {1: [9.0]}), str(tmp_path / "out")
        )
    assert collect_sorted_rows(result.table, "ts", "current_activity") == [
        (at(hour), 1.0) for hour in (0, 1, 9)
    ]
    assert read_counter.value == result.report["input_rows"] == 5
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize(("events_per_task", "tasks"), [(50_000, 1), (5, 8)])
def test_partition_count_scales_with_batch_size(
    spark, feed, tmp_path, monkeypatch, events_per_task, tasks
):
    partition_counts = []

    def tally_spy(events):
        partition_counts.append(events.rdd.getNumPartitions())
        return _tally(events)

    monkeypatch.setattr("gridtide.streaming.events._tally", tally_spy)
    monkeypatch.setattr(
        "gridtide.streaming.events.MIN_EVENTS_PER_TASK", events_per_task
    )
    write_events_to_feed(
        feed,
        arrow_table("live_events", [event(event_id, 0, 0) for event_id in range(100)]),
    )
    assert summarize_hours(spark, feed, str(tmp_path)).report["input_rows"] == 100
    assert partition_counts == [tasks]


def test_row_count_is_marked_inexact_when_tasks_are_recomputed(spark):
    single_pass = Observation()
    recomputed = Observation()
    _track_row_count(spark.range(100), single_pass).collect()
    # A sort runs its upstream tasks twice (first for sampling), which mimics recomputation after executor loss.
    _track_row_count(spark.range(100), recomputed).sort("id", ascending=False).collect()
    assert (single_pass.get, recomputed.get) == (
        {"rows": 100, "exact": True},
        {"rows": 200, "exact": False},
    )


def test_reused_ids_and_null_keys_are_counted_and_all_null_event_is_rejected(
    spark, feed, tmp_path
):
    # Synthetic feed contract violations: one ID with two amounts, a null ID, a null arrival time and an all-null row.
    malformed = [
        event(1, 0, 0),
        event(1, 0, 0, 2.0),
        event(None, 0, 0, 4.0),
        (2, at(0), None, 1, 214, "internet", 8.0),
    ]
    for events in (
        [*malformed, *malformed, (None,) * 7],
        [],
        [*malformed, event(1, 0.5, 0.5, 16.0)],
    ):
        write_events_to_feed(feed, arrow_table("live_events", events))
        result = summarize_hours(spark, feed, str(tmp_path))
    assert collect_sorted_rows(result.table, "total_activity", "event_count") == [
        (19.0, 5)
    ]
    expected_counts = {"batches": 3, "input_rows": 14, "redelivered": 8, "used": 5}
    assert result.report == expected_counts | {"refused": {"missing_cell": 1}}
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "refused_events"))
    ) == [(*(None,) * 7, "missing_cell", 0)]


def test_live_state_writes_only_changed_cells_between_snapshots(spark, feed, tmp_path):
    initial_events = [
        (cell, at(0), at(0), cell, 214, "internet", 1.0) for cell in range(1, 51)
    ]
    write_events_to_feed(feed, arrow_table("live_events", initial_events))
    for event_id in (51, 52, 53):
        write_events_to_feed(
            feed, arrow_table("live_events", [event(event_id, 0.5, 0.5)])
        )
    state = track_cells(
        spark, Feed(feed.folder, files_per_batch=1), str(tmp_path), compact_every=3
    ).table
    assert collect_sorted_rows(state, "grid_id", "current_events") == [
        (1, 4),
        *((cell, 1) for cell in range(2, 51)),
    ]
    changes, snapshots = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("grid_state_changes", "grid_state")
    )
    assert (
        changes.count(),
        collect_sorted_rows(snapshots.select("batch").distinct()),
    ) == (53, [(2,)])


def test_alerts_are_written_only_for_closed_windows(spark, feed, tmp_path):
    def run_baseline_alerts(history):
        result = alert_against_baseline(spark, feed, history, str(tmp_path))
        written_alerts = spark.read.schema(result.table.schema).parquet(
            str(tmp_path / "baseline_alerts")
        )
        return collect_sorted_rows(
            result.table, "ts", "alert_type"
        ), collect_sorted_rows(written_alerts, "ts", "alert_type")

    write_events_to_feed(feed, arrow_table("live_events", [event(1, 0.1, 0.1)]))
    assert run_baseline_alerts(hourly_table(spark, {1: [10.0]})) == (
        [(at(0), "ACTIVITY_DROP")],
        [],
    )
    write_events_to_feed(
        feed,
        arrow_table("live_events", [event(2, 0.9, 2.9, 30.0), event(3, 5, 5, 10.0)]),
    )
    assert run_baseline_alerts(hourly_table(spark, {1: [999.0]})) == (
        [(at(0), "HIGH_ACTIVITY")],
        [(at(0), "HIGH_ACTIVITY")],
    )


def test_rejected_events_are_quarantined_once_with_reason(spark, feed, tmp_path):
    invalid_events = [
        event(1, 0, 2.1),
        event(2, 99, 1),
        event(3, 1, 1, -1.0),
        event(4, 1, 1, kind="heartbeat"),
    ]
    write_events_to_feed(
        feed,
        arrow_table("live_events", [*invalid_events, *invalid_events, event(5, 1, 1)]),
    )
    assert collect_sorted_rows(
        summarize_hours(spark, feed, str(tmp_path)).table, "ts", "event_count"
    ) == [(at(1), 1)]
    rejected = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "refused_events")), "event_id", "reason"
    )
    assert rejected == [
        (1, "late"),
        (2, "early"),
        (3, "bad_amount"),
        (4, "unknown_kind"),
    ]


def test_batch_reader_loads_landed_events_and_daily_files(spark, feed, tmp_path):
    raw_zone = tmp_path / "zone"
    write_daily_file(raw_zone, daily_file_name(12), VALID_LINE)
    landed_files = {}
    for event_id in (1, 2):
        write_events_to_feed(
            feed,
            arrow_table(
                "live_events",
                [event(event_id, 0.5, 9, 1e-7), event(-event_id, 1, 9, kind="other")],
            ),
        )
        land_events(spark, feed, str(raw_zone))
        assert read_file_contents(raw_zone / "live").items() > landed_files.items()
        landed_files = read_file_contents(raw_zone / "live")
    assert collect_sorted_rows(
        read_records(spark, raw_zone), "datetime", "internet"
    ) == [
        ("2024-03-04 00:00:00", 1e-7),
        ("2024-03-04 00:00:00", 1e-7),
        ("2024-03-12 00:00:00", 5.0),
    ]
    assert spark.read.parquet(str(raw_zone / "refused_events")).count() == 2


def test_incoming_files_are_split_into_clean_and_rejected_rows_once(spark, tmp_path):
    for day in (12, 13):
        write_daily_file(
            tmp_path / "in",
            daily_file_name(day),
            VALID_LINE,
            VALID_LINE,
            "soon,1,214,1,1,1,1,1",
        )
        result = split_arriving_files(spark, tmp_path / "in", str(tmp_path / "out"))
        assert result.report == {
            "clean_rows": 2 * (day - 11),
            "rejected_rows": day - 11,
        }
    sinks = (("clean", 2, 30.0), ("rejected", 1, None))
    assert collect_sorted_rows(result.table) == [
        (daily_file_name(day), *sink) for day in (12, 13) for sink in sinks
    ]
    assert set(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / "rejected")), "reason"
        )
    ) == {("bad_timestamp",)}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_feed_returns_no_rows(spark, feed, tmp_path, name):
    assert (
        STREAMING_JOBS[name](
            spark, feed, hourly_table(spark, {1: [4.0]}), str(tmp_path / "out")
        ).table.collect()
        == []
    )


def test_continuous_job_runs_until_any_query_is_stopped(spark, feed, tmp_path):
    results = []
    job_thread = threading.Thread(
        target=lambda: results.append(
            land_events(spark, feed, str(tmp_path / "zone"), "1 second")
        )
    )
    job_thread.start()
    write_events_to_feed(feed, arrow_table("live_events", [event(1, 0, 0)]))
    deadline = time.monotonic() + 120
    while (
        not (tmp_path / "zone/checkpoints/live/commits/0").exists()
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    spark.streams.active[0].stop()
    job_thread.join(120)
    assert spark.streams.active == []
    assert results[0].table.count() == 1
