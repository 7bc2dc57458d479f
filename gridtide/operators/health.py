"""Health of pipeline runs and of each area's data, derived from the run table and the ingestion log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.labels import all_labels, first_label, is_true
from gridtide.functions.measures import sum_or_zero
from gridtide.functions.parsing import parse_iso_time
from gridtide.functions.times import hours_between, time_literal
from gridtide.operators.frames import figures, alias_columns
from gridtide.operators.gate import DUPLICATE, REJECTED, VALID

TASKS = ("ingest", "validate", "process", "load")
SUCCESS = "success"
SKIPPED = "skipped"
FAILED = "failed"
UPSTREAM_FAILED = "upstream_failed"
STALE_AFTER_HOURS = 24


def deduplicate_attempts(log: DataFrame) -> DataFrame:
    """Keep the earliest log entry per file and run, so that logging a file is idempotent."""
    first_entry = F.min(F.struct("processed_at", "status", "row_count"))
    return (
        log.groupBy("filename", "run_id")
        .agg(first_entry.alias("entry"))
        .select("filename", "run_id", "entry.*")
    )


def _rejected_row_count() -> Column:
    return sum_or_zero(F.when(F.col("status") != VALID, F.col("row_count")))


def routing_metrics() -> dict[str, Column]:
    """Return aggregates over routed files that count valid files, input rows and rejected rows."""
    return {
        "files_valid": F.count_if(F.col("status") == VALID),
        "rows_in": sum_or_zero("row_count"),
        "rows_rejected": _rejected_row_count(),
    }


def audit_ingestion(log: DataFrame) -> DataFrame:
    """Summarize ingestion attempts, acceptance time and quarantined rows per file name."""
    status = F.col("status")
    return (
        deduplicate_attempts(log)
        .groupBy("filename")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == REJECTED).alias("rejected_attempts"),
            F.count_if(status == DUPLICATE).alias("duplicate_attempts"),
            _rejected_row_count().alias("quarantined_rows"),
            F.min(F.when(status == VALID, F.col("processed_at"))).alias("accepted_at"),
            F.max("processed_at").alias("last_attempt_at"),
        )
    )


def with_run_health(runs: DataFrame) -> DataFrame:
    """Add ``task_states``, ``reasons`` and ``healthy`` based on each run's task states and metrics."""
    states = {task: F.col(f"{task}_state") for task in TASKS}
    has_metrics = (
        F.col("rows_published").isNotNull()
        & (states["process"] == SUCCESS)
        & (states["load"] == SUCCESS)
    )
    failure_conditions = {
        **{task: ~is_true(states[task].isin(SUCCESS, SKIPPED)) for task in TASKS},
        "no_valid_files": (states["ingest"] == SUCCESS) & (F.col("files_valid") == 0),
        "no_metrics": ~is_true(has_metrics),
    }
    task_states = F.struct(*(state.alias(task) for task, state in states.items()))
    return runs.withColumns(
        {"task_states": task_states, "reasons": all_labels(failure_conditions)}
    ).withColumn(
        "healthy", (F.array_size("reasons") == 0) & is_true(F.col("rows_published") > 0)
    )


def run_statuses(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return every run with its file routing metrics and health status."""
    metrics = routing_metrics()
    metrics_per_run = (
        deduplicate_attempts(log.filter(F.col("run_id").isNotNull()))
        .groupBy("run_id")
        .agg(*alias_columns(metrics))
    )
    return with_run_health(
        runs.join(metrics_per_run, "run_id", "left").fillna(0, list(metrics))
    )


def area_states(runs: DataFrame, log: DataFrame, cells: DataFrame) -> DataFrame:
    """Derive each area's ``state`` from its latest run.

    FAILED: the run was unhealthy, or there is none. DEGRADED: it rejected rows, or its data is more
    than a day older than the latest run across all areas. HEALTHY otherwise.
    """
    latest_run_ts = time_literal(figures(runs, latest=F.max("run_ts"))["latest"])
    latest_runs = (
        run_statuses(runs, log)
        .groupBy("area")
        .agg(
            F.max(
                F.struct(
                    "run_ts",
                    "run_id",
                    "healthy",
                    "rows_rejected",
                    "nulls_handled",
                    "as_of",
                )
            ).alias("last"),
            F.max(F.when(F.col("healthy"), F.col("run_ts"))).alias("last_healthy_run"),
        )
        .select("area", "last.*", "last_healthy_run")
        .withColumn(
            "staleness_hours",
            hours_between(parse_iso_time(F.col("as_of")), latest_run_ts),
        )
    )
    state_conditions = {
        "FAILED": ~is_true(F.col("healthy")),
        "DEGRADED": (F.col("rows_rejected") > 0)
        | ~is_true(F.col("staleness_hours") <= STALE_AFTER_HOURS),
    }
    return latest_runs.join(cells.select("area").distinct(), "area", "full").select(
        "area",
        first_label(state_conditions, "HEALTHY").alias("state"),
        "run_id",
        "rows_rejected",
        "nulls_handled",
        "staleness_hours",
        "last_healthy_run",
    )
