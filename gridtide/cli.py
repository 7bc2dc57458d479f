"""Command-line interface: ``python -m gridtide <job> --option value``.

Options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from gridtide.errors import GridtideError, MissingInputError
from gridtide.operators import serving
from gridtide.operators.alerts import AlertRules
from gridtide.operators.examples import LabellingConfig
from gridtide.plans import (
    activity_batch,
    alerting,
    clean_layer,
    daily_run,
    daily_scoring,
    dashboard,
    feature_store,
    hourly_table,
    ingestion,
    learning_run,
    maps,
    quality,
    retention,
    run_status,
    scoring,
    training,
    usage_summary,
    warehouse,
)
from gridtide.queries.catalog import all_queries
from gridtide.session import build_session
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sources.tables import read_hourly
from gridtide.streaming import hourly, live_state, raw_zone
from gridtide.streaming.events import Feed

logger = logging.getLogger(__name__)


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> JobResult | DataFrame:
    """Run a named query over a folder of the standard tables, and show or publish its result."""
    queries = all_queries()
    if name not in queries:
        raise MissingInputError(
            f"there is no query {name}; choose from {', '.join(queries)}"
        )
    result_df = queries[name](spark, data)
    return (
        result_df
        if output is None
        else OutputFolder(spark, output).publish(name, result_df)
    )


JOBS: dict[str, Callable[..., JobResult | DataFrame]] = {
    "day": daily_run.run_day,
    "gate": ingestion.route_deliveries,
    "batch": activity_batch.run_activity_batch,
    "batch-refresh": activity_batch.refresh_activity,
    "batch-clamped": activity_batch.run_clamped_batch,
    "clean": activity_batch.publish_clean_records,
    "clean-refresh": clean_layer.refresh_clean_layer,
    "quarantine": activity_batch.quarantine_records,
    "daily-totals": activity_batch.export_daily_totals,
    "usage": usage_summary.summarize_usage,
    "refresh-dates": hourly_table.refresh_dates,
    "upsert-hours": hourly_table.upsert_hours,
    "add-files": hourly_table.add_accepted_files,
    "check-keys": quality.find_repeated_keys,
    "check-hourly": quality.verify_hourly_table,
    "check-leakage": quality.check_feature_leakage,
    "reconcile": quality.reconcile_summaries,
    "flatten-uploads": maps.flatten_uploads,
    "update-map": maps.update_map,
    "warehouse-load": warehouse.load_star,
    "warehouse-refresh": warehouse.refresh_star,
    "warehouse-append": warehouse.append_new_hours,
    "warehouse-surrogate": warehouse.load_with_surrogate_keys,
    "warehouse-publish": warehouse.publish_to_database,
    "warehouse-sql": warehouse.query_warehouse,
    "dashboard": dashboard.refresh_dashboard,
    "overview": serving.overview,
    "cell": serving.cell_activity,
    "hotspots": serving.hotspots,
    "graded-alerts": serving.graded_alerts,
    "movers": serving.movers_by_growth,
    "movers-ratio": serving.movers_by_ratio,
    "alerts": alerting.export_alerts,
    "anomalies": alerting.score_anomalies,
    "features": feature_store.build_features,
    "features-append": feature_store.append_features,
    "features-newest": feature_store.publish_newest_features,
    "profiles": feature_store.look_up_profiles,
    "train": training.train_model,
    "model-info": training.describe_model,
    "score": scoring.score_risk,
    "score-days": daily_scoring.score_new_days,
    "score-requests": scoring.answer_risk_requests,
    "daily-risk": scoring.publish_daily_risk,
    "learn": learning_run.run_learning,
    "run-statuses": run_status.publish_run_statuses,
    "status": run_status.read_status,
    "status-view": run_status.view_statuses,
    "retention-plan": retention.plan_retention,
    "retention": retention.apply_retention,
    "stream-files": raw_zone.split_arriving_files,
    "stream-land": raw_zone.land_events,
    "stream-hours": hourly.summarize_hours,
    "stream-alerts": hourly.alert_against_baseline,
    "stream-spikes": hourly.alert_on_spikes,
    "stream-state": live_state.track_cells,
    "live-state": live_state.read_cell_state,
    "query": run_query,
}

# Parameters of these types are expanded into one option per field.
_CONFIG_CLASSES = (AlertRules, Feed, LabellingConfig)
_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        # The database connection comes from the Spark config, which keeps its password out of the process list.
        if parameter.name in ("spark", "database"):
            continue
        flag = "--" + parameter.name.replace("_", "-")
        type_hints = (parameter.annotation, *get_args(parameter.annotation))
        if parameter.annotation in _CONFIG_CLASSES:
            _add_options(parser, parameter.annotation)
        elif bool in type_hints:
            parser.add_argument(flag, action="store_true")
        else:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=next(
                    (parse for hint, parse in _PARSERS.items() if hint in type_hints),
                    str,
                ),
                choices=next(
                    (
                        get_args(hint)
                        for hint in type_hints
                        if get_origin(hint) is Literal
                    ),
                    None,
                ),
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )


def _build_job_arguments(
    job: Callable, options: argparse.Namespace, spark: SparkSession
) -> dict[str, Any]:
    arguments = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            arguments[name] = spark
        elif parameter.annotation is DataFrame:
            arguments[name] = read_hourly(spark, getattr(options, name))
        elif parameter.annotation in _CONFIG_CLASSES:
            arguments[name] = parameter.annotation(
                **_build_job_arguments(parameter.annotation, options, spark)
            )
        elif name in options:
            arguments[name] = getattr(options, name)
    return arguments


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridtide", description="Spark jobs for hourly activity on a grid of cells."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print its JSON report or the first rows of its result, and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridtide").setLevel(logging.INFO)
    job = JOBS[options.job]
    try:
        result = job(
            **_build_job_arguments(
                job, options, build_session(f"gridtide {options.job}")
            )
        )
    except GridtideError as error:
        logger.error("%s failed: %s", options.job, error)
        return 1
    if isinstance(result, JobResult):
        print(
            json.dumps(
                {"path": result.path, "report": result.report}, default=str, indent=2
            )
        )
    else:
        result.show(50, truncate=False)
    return 0
