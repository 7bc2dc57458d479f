"""Orchestrate the daily pipeline: validation, batch processing, warehouse load and status reporting.

The workspace contains ``raw_zone``, ``activity``, ``warehouse`` and ``status``.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.errors import GridtideError
from gridtide.functions.labels import all_labels, map_codes
from gridtide.functions.measures import sum_or_zero
from gridtide.functions.times import time_literal, utc_now
from gridtide.operators.frames import figures, single_row
from gridtide.operators.gate import VALID
from gridtide.operators.health import (
    FAILED,
    SUCCESS,
    TASKS,
    UPSTREAM_FAILED,
    routing_metrics,
    with_run_health,
)
from gridtide.plans.activity_batch import refresh_activity
from gridtide.plans.ingestion import INGESTION_LOG, read_pending, route_deliveries
from gridtide.plans.run_status import STATUS_FIELDS, write_status
from gridtide.plans.warehouse import measure_star, refresh_star
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sources.tables import Source

logger = logging.getLogger(__name__)

_REASON_MESSAGES = {
    **{task: f"the {task} task did not succeed" for task in TASKS},
    "no_valid_files": "no valid file was delivered",
    "no_metrics": "the warehouse could not be measured",
}


class UnhealthyRunError(GridtideError):
    """Raised when a run is unhealthy. ``result`` holds the written status; any task error is chained as the cause."""

    def __init__(self, result: JobResult):
        super().__init__("; ".join(result.report["reasons"]))
        self.result = result


@dataclass
class _DailyRunTasks:
    """The tasks of a single daily run."""

    spark: SparkSession
    landing: Source
    cell_map: Source
    workspace: str
    run_id: int
    earlier_log: Source | None
    earlier_records: Source | None

    def __post_init__(self) -> None:
        self.zone = f"{self.workspace}/raw_zone"
        self.activity = f"{self.workspace}/activity"
        self.warehouse = f"{self.workspace}/warehouse"

    def ingest(self) -> None:
        read_pending(self.spark, self.landing, self.zone)

    def validate(self) -> None:
        route_deliveries(
            self.spark,
            self.landing,
            self.zone,
            self.run_id,
            self.earlier_log,
            self.earlier_records,
        )

    def process(self) -> None:
        refresh_activity(
            self.spark, self.zone, self.cell_map, self.activity, self.earlier_records
        )

    def load(self) -> None:
        refresh_star(self.spark, self.activity, self.cell_map, self.warehouse)

    def measure_gate(self) -> dict:
        # Read from the ingestion log so that a restarted run also counts the files from its first attempt.
        entries = (
            OutputFolder(self.spark, self.zone)
            .read(INGESTION_LOG)
            .filter(F.col("run_id") == self.run_id)
        )
        null_count = sum_or_zero(
            F.when(F.col("status") == VALID, F.col("empty_measures"))
        )
        return figures(entries, **routing_metrics(), nulls_handled=null_count)


def _run_tasks_sequentially(
    tasks: Mapping[str, Callable[[], None]],
) -> tuple[dict[str, str], Exception | None]:
    """Run tasks in order, stopping at the first failure. Return the task states and the exception, if any."""
    states = dict.fromkeys(tasks, UPSTREAM_FAILED)
    for name, task in tasks.items():
        try:
            task()
        except Exception as error:
            logger.exception("the %s task failed", name)
            return states | {name: FAILED}, error
        states[name] = SUCCESS
    return states, None


def _collect_metrics(daily_run: _DailyRunTasks, states: Mapping[str, str]) -> dict:
    """Collect metrics for successful tasks. Errors are only logged so that the status record is still written."""
    metrics = {"files_valid": 0}
    try:
        if states["validate"] == SUCCESS:
            metrics |= daily_run.measure_gate()
        if states["load"] == SUCCESS:
            metrics |= measure_star(daily_run.spark, daily_run.warehouse)
    except Exception:
        logger.exception("the run's figures could not be collected")
    return metrics


def _build_status_record(
    spark: SparkSession, states: Mapping[str, str], values: Mapping[str, object]
) -> DataFrame:
    literals = {
        name: time_literal(value) if isinstance(value, datetime) else value
        for name, value in values.items()
    }
    run_df = single_row(
        spark,
        **{
            name: F.lit(literals.get(name)).cast(dtype)
            for name, dtype in STATUS_FIELDS.items()
        },
        **{f"{task}_state": F.lit(state) for task, state in states.items()},
    )
    reasons = F.concat(
        F.transform("reasons", lambda code: map_codes(code, _REASON_MESSAGES)),
        all_labels({"nothing was published": F.col("rows_published") == 0}),
    )
    return with_run_health(run_df).withColumn("reasons", reasons).select(*STATUS_FIELDS)


def run_day(
    spark: SparkSession,
    landing: Source,
    cell_map: Source,
    workspace: str,
    run_id: int,
    earlier_log: Source | None = None,
    earlier_records: Source | None = None,
) -> JobResult:
    """Validate the landing files, update the hourly table and the warehouse, and record the run's health.

    Processing is incremental: only new raw zone files are read and only the affected date partitions are
    rewritten, so the cost of a daily run does not grow with the history.

    If a task fails, downstream tasks are skipped and all published outputs are left unchanged. The status record
    is always written, after which an unhealthy run raises ``UnhealthyRunError``. Reuse the same ``run_id``
    when restarting a run. ``earlier_log`` and ``earlier_records`` are the ingestion log and raw records that
    predate the workspace.
    """
    started_at = utc_now()
    daily_run = _DailyRunTasks(
        spark, landing, cell_map, workspace, run_id, earlier_log, earlier_records
    )
    tasks = {
        "ingest": daily_run.ingest,
        "validate": daily_run.validate,
        "process": daily_run.process,
        "load": daily_run.load,
    }
    states, error = _run_tasks_sequentially(tasks)
    run_metadata = {
        "run_id": run_id,
        "run_ts": started_at,
        "error": error and f"{type(error).__name__}: {error}",
    }
    status = _build_status_record(
        spark, states, run_metadata | _collect_metrics(daily_run, states)
    )
    write_status(
        status, f"{workspace}/status", f"{run_id}-{started_at:%Y%m%dT%H%M%S%f}"
    )
    result = JobResult(status, status.first().asDict(recursive=True), str(workspace))
    if not result.report["healthy"]:
        raise UnhealthyRunError(result) from error
    return result
