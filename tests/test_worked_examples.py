"""Query tests on a small synthetic network, with hand-calculated expected results.

At hour 3, cell 1 is at 10x its baseline, cell 2 at exactly 4x and cell 4 at 5x. Cell 3 has been at 8x for two hours
but its activity is too low to trigger alerts. Cells 5 and 6 are constant, and cell 7 has only one record.
"""

from datetime import date

import pytest

from gridtide.operators.evidence import gather_evidence, map_statuses
from gridtide.queries.catalog import all_queries
from gridtide.queries.inputs import load_cells, load_hourly
from tests.builders import (
    at,
    daily_file_name,
    hourly_table,
    record,
    collect_sorted_rows,
    square,
    write_tables,
)

HOUR_OFFSETS = (-30, 0, 1, 2, 3)
HOURLY_ACTIVITY_TOTALS = {
    1: (8, 8, 8, 8, 80),
    2: (8, 8, 8, 8, 32),
    3: (0.25, 0.25, 0.25, 2, 2),
    4: (8, 8, 8, 8, 40),
}
HOURLY_ACTIVITY_TOTALS |= {5: (8,) * 5, 6: (8,) * 5, 7: (100,)}
GOOD = ("success",) * 4
BROKEN = ("success", "success", "failed", None)
SPIKE_AND_HIGH_ACTIVITY_ALERTS = ["ACTIVITY_SPIKE", "HIGH_ACTIVITY"]


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    history = [
        (cell, at(hour), 0.0, 0.0, 0.0, 0.0, float(total))
        for cell, totals in HOURLY_ACTIVITY_TOTALS.items()
        for hour, total in zip(HOUR_OFFSETS, totals)
    ]
    geometries = {
        1: square(0, 0),
        2: square(10, 0),
        3: square(1, 1),
        6: None,
        7: square(20, 0),
    }
    cells = [(cell, "abc", cell, geometry) for cell, geometry in geometries.items()]
    hourly_timestamps = [f"2024-03-04 {hour:02d}:00:00" for hour in range(24)]
    timestamps_by_file = {
        "full.csv": [*hourly_timestamps, "2024-03-03 23:00:00"],
        "gaps.csv": [
            *hourly_timestamps[:5],
            *hourly_timestamps[7:],
            *["2024-03-04 08:30:00"] * 2,
            "?",
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("network"),
        hourly_history=history,
        hourly_backfill=[
            *history,
            history[0],
            (None, at(0.5), None, 0.0, 0.0, 0.0, 0.0),
            (9, at(0), *[-1.0] * 5),
        ],
        grid_cells=[*cells, (4, "def", 0, square(11, 0)), (None, "jkl", 0, None)],
        risk_models=[("1", at(-99), -2.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0)],
        raw_activity=[
            record(ts, file=name)
            for name, timestamps in timestamps_by_file.items()
            for ts in timestamps
        ],
        job_runs=[
            (1, "abc", at(0), *GOOD, 7, 10, "2024-03-03T05:00:00Z"),
            (2, "def", at(5), *BROKEN, None, None, None),
            (3, "def", at(5), *GOOD, 0, 10, "2024-03-04T04:45:00"),
            (4, "ghi", at(1), *GOOD, 0, 10, "2024-03-04T00:00:00"),
            (5, "ghi", at(2), *BROKEN, None, None, "2024-03-04T06:00:00"),
            (6, "mno", at(2), "skipped", *GOOD[1:], 0, 10, "yesterday"),
        ],
        ingestion_log=[
            ("a", "VALID", 10, "", at(0), 1),
            ("a", "DUPLICATE", 10, "", at(5), 3),
            ("a", "VALID", 10, "", at(6), 3),
            ("b", "VALID", 20, "", at(5), 3),
            ("c", "VALID", 30, "", at(1), 4),
            ("d", "REJECTED", 4, "", at(6 - 720), None),
            ("d", "REJECTED", 5, "", at(6 - 720), None),
            ("e", "REJECTED", 0, "", at(5 - 720), None),
        ],
        landing_lines=[
            (name, at(0), line, "")
            for name in ("x.txt", daily_file_name(4))
            for line in (1, 2)
        ],
        grid_lookups=[(cell, cell, None, None, None) for cell in (1, 2, 3, 5)],
        stored_features=[
            (1, at(3), 1.0, 1.0, 1, 1.0, 1.0, 1.0, "OK"),
            (2, at(1.5), None, 1.0, 1, float("nan"), 1.0, 1.0, None),
            (5, at(3), 1.0, 1.0, 1, 1.0, 1.0, 1.0, "OK"),
        ],
    )


@pytest.fixture
def ask(spark, network):
    return lambda query_name: all_queries()[query_name](spark, network)


def test_area_health_handles_freshness_boundary_tied_runs_and_missing_runs(ask):
    assert collect_sorted_rows(ask("area_health_state")) == [
        ("abc", "HEALTHY", 1, 0, 7, 24.0, at(0)),
        ("def", "DEGRADED", 3, 10, 0, 0.25, at(5)),
        ("ghi", "FAILED", 5, 0, None, -1.0, at(1)),
        ("jkl", "FAILED", None, None, None, None, None),
        ("mno", "DEGRADED", 6, 0, 0, None, at(2)),
    ]


def test_status_view_returns_stored_status_or_default(ask):
    assert collect_sorted_rows(
        ask("run_status_view"),
        "area",
        "healthy",
        "reasons",
        "run_id",
        "load_state",
        "freshness_hours",
    ) == [
        ("abc", True, [], 1, "success", 24.0),
        ("def", True, [], 3, "success", 0.25),
        (
            "ghi",
            False,
            ["process", "load", "no_valid_files", "no_metrics"],
            5,
            None,
            -1.0,
        ),
        ("jkl", False, ["no_record"], None, None, None),
        ("mno", True, [], 6, "success", None),
    ]


def test_ingestion_audit_uses_first_log_entry_per_attempt(ask):
    assert collect_sorted_rows(
        ask("ingestion_audit").filter("filename IN ('a', 'd')")
    ) == [
        ("a", 2, 0, 1, 10, at(0), at(5)),
        ("d", 1, 1, 0, 4, None, at(6 - 720)),
    ]


def test_retention_keeps_raw_files_logs_current_outputs_and_files_exactly_90_days_old(
    ask,
):
    decisions = ask("zone_retention_job")
    assert decisions.count() == 6 + 6 + 6 + 2
    assert collect_sorted_rows(
        decisions.filter("action <> 'keep'"), "zone", "name", "run_id", "action"
    ) == [
        ("analytics", "def", 2, "delete"),
        ("analytics", "ghi", 5, "delete"),
        ("landing", daily_file_name(4), None, "delete"),
        ("rejected", "e", None, "archive"),
    ]


def test_cadence_check_reports_gaps_unaligned_timestamps_and_late_rows(ask):
    assert collect_sorted_rows(ask("hourly_cadence_check")) == [
        ("full.csv", date(2024, 3, 3), 1, list(range(23)), 0, None, False),
        ("full.csv", date(2024, 3, 4), 24, [], 0, 3600, True),
        ("gaps.csv", date(2024, 3, 4), 22, [5, 6], 2, 10_800, False),
    ]


def test_hourly_table_checks_fail_on_duplicate_and_invalid_rows(ask):
    assert collect_sorted_rows(ask("hourly_table_checks")) == [
        ("ids_in_map_range", 1, False),
        ("keys_present", 1, False),
        ("keys_unique", 1, False),
        ("measures_valid", 2, False),
        ("times_on_the_hour", 1, False),
    ]


def test_profile_lookups_report_missing_features_and_unknown_cells(ask):
    assert collect_sorted_rows(
        ask("grid_profile_lookups"), "grid_id", "status", "missing", "freshness_hours"
    ) == [
        (1, "ok", [], 0.0),
        (2, "missing_features", ["avg_activity", "peak_ratio"], 1.5),
        (3, "no_features", None, None),
        (5, "unknown_grid", None, None),
    ]


def test_evidence_reports_missing_inputs(ask):
    columns = (
        "current_activity",
        "baseline_activity",
        "anomaly_score",
        "rule_alerts",
        "prior_anomalies",
        "missing",
    )
    assert collect_sorted_rows(ask("grid_evidence"), "grid_id", *columns) == [
        (1, 80.0, 8.0, 9.0, SPIKE_AND_HIGH_ACTIVITY_ALERTS, 0, []),
        (2, 32.0, 8.0, 3.0, SPIKE_AND_HIGH_ACTIVITY_ALERTS, 0, []),
        (3, 2.0, 0.25, 7.0, [], 1, []),
        (4, 40.0, 8.0, 4.0, SPIKE_AND_HIGH_ACTIVITY_ALERTS, 0, []),
        (5, 8.0, 8.0, 0.0, [], 0, ["status", "location"]),
        (6, 8.0, 8.0, 0.0, [], 0, ["location"]),
        (7, None, None, None, [], 0, ["current", "baseline", "anomaly"]),
    ]


def test_evidence_and_map_ignore_rows_after_as_of(spark, network, ask):
    hourly = load_hourly(spark, network)
    cells = load_cells(spark, network)
    area_states = ask("area_health_state")
    hourly_with_future = hourly.unionByName(
        hourly_table(spark, {1: {27: 80.0}, 3: {4: 900.0}, 8: {4: 4.0}})
    )
    for view, inputs in (
        (gather_evidence, (cells, area_states)),
        (map_statuses, (cells,)),
    ):
        assert collect_sorted_rows(
            view(hourly_with_future, *inputs, as_of=at(3))
        ) == collect_sorted_rows(view(hourly, *inputs))


def test_high_severity_requires_corroboration_and_healthy_area(ask):
    assert collect_sorted_rows(ask("evidence_severity")) == [
        (1, True, False, True, "HEALTHY", "HIGH"),
        (2, False, False, True, "HEALTHY", "ATTENTION"),
        (3, True, True, False, "HEALTHY", "HIGH"),
        (4, True, False, True, "DEGRADED", "ATTENTION"),
        (5, False, False, False, None, None),
        (6, False, False, False, "HEALTHY", "NORMAL"),
        (7, False, False, False, "HEALTHY", None),
    ]


def test_map_shows_highest_severity_for_listed_cells(ask):
    assert collect_sorted_rows(ask("map_status_layer")) == [
        (1, "HIGH", True, 2, 0.5, 0.5),
        (2, "HIGH", True, 2, 10.5, 0.5),
        (3, "ATTENTION", True, 0, 1.5, 1.5),
        (4, "HIGH", True, 2, 11.5, 0.5),
        (6, "ATTENTION", True, 0, None, None),
    ]


def test_lower_threshold_flags_cell_exactly_at_current_threshold(ask):
    assert collect_sorted_rows(ask("anomaly_threshold_sweep"))[4:] == [
        (at(1), "current", 3.0, 0, 0, None, 0),
        (at(1), "trial", 2.1, 0, 0, None, 0),
        (at(2), "current", 3.0, 1, 0, 0.0, 1),
        (at(2), "trial", 2.1, 1, 0, 0.0, 1),
        (at(3), "current", 3.0, 3, 2, 2 / 3, 3),
        (at(3), "trial", 2.1, 4, 3, 0.75, 3),
    ]


def test_signals_disagree_only_for_low_activity_cell(ask):
    review_rows = collect_sorted_rows(ask("signal_review").drop("anomaly_score"))
    assert len(review_rows) == 30
    assert [
        row for row in review_rows if row[2:] != (False, False, False, "AGREE")
    ] == [
        (1, at(3), True, True, True, "AGREE"),
        (2, at(3), True, True, True, "AGREE"),
        *((3, at(hour), True, False, hour == 2, "DISAGREE") for hour in HOUR_OFFSETS),
        (4, at(3), True, True, True, "AGREE"),
    ]


def test_episodes_in_diagonally_adjacent_cells_merge_into_one_incident(ask):
    assert collect_sorted_rows(ask("area_wide_incidents")) == [
        (at(2), 3, at(3), 2, 3, 9.0),
        (at(3), 4, at(3), 1, 1, 4.0),
    ]


def test_hotspot_zones_include_cells_at_threshold(ask):
    expected_zones = [
        (1, 1, 1, 80.0),
        (2, 2, 2, 72.0),
        (4, 2, 2, 72.0),
        (5, 5, 1, 8.0),
        (6, 6, 1, 8.0),
    ]
    assert collect_sorted_rows(ask("hotspot_zones")) == expected_zones
