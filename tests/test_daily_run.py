import json

import pytest

from gridtide.plans.daily_run import UnhealthyRunError, run_day
from gridtide.plans.run_status import publish_run_statuses, read_status
from gridtide.queries.ingestion import end_to_end_daily_run
from tests.builders import (
    at,
    cell_map,
    read_file_contents,
    table,
)


def test_status_is_written_when_landing_directory_is_missing(spark, tmp_path):
    with pytest.raises(UnhealthyRunError):
        run_day(spark, tmp_path / "absent", tmp_path / "absent", tmp_path, run_id=1)
    status = read_status(spark, tmp_path / "status").first()
    assert (status.task_states.ingest, status.healthy, status.freshness_hours) == (
        "failed",
        False,
        None,
    )


def test_end_to_end_query_raises_on_unexpected_task_error(
    spark, awkward_tables, monkeypatch
):
    def raise_disk_full(*args):
        raise OSError("disk full")

    monkeypatch.setattr("gridtide.plans.daily_run.route_deliveries", raise_disk_full)
    with pytest.raises(UnhealthyRunError, match="validate task"):
        end_to_end_daily_run(spark, awkward_tables)


def test_missing_status_is_reported_as_unhealthy(spark, tmp_path):
    status = read_status(spark, tmp_path).first()
    assert (status.healthy, len(status.reasons), status.run_id) == (False, 1, None)


def test_latest_status_is_written_as_json_partitioned_by_area(spark, tmp_path):
    task_states = ("success", "success", "success", "failed")
    runs = [
        (run_id, area, at(run_id), *task_states, 0, 1, None)
        for run_id, area in enumerate(["abc", "def", "abc"])
    ]
    result = publish_run_statuses(
        spark,
        table(spark, "job_runs", runs),
        table(spark, "ingestion_log", []),
        tmp_path,
    )
    (latest_status,) = map(
        json.loads, read_file_contents(f"{result.path}/latest_json/area=abc").values()
    )
    assert (latest_status["run_id"], latest_status["task_states"]["load"]) == (
        2,
        "failed",
    )
    assert latest_status["reasons"] == ["load", "no_valid_files", "no_metrics"]
    assert spark.read.json(f"{result.path}/run_status_json").count() == 3
