"""Run the ML pipeline stages in order, passing results between them through persisted tables.

Each stage publishes to its own workspace folder and reads only published outputs, so a failed run
can resume from the stage that failed.
"""

import logging
from typing import Literal

from pyspark.sql import SparkSession

from gridtide.operators.checks import require
from gridtide.operators.examples import (
    has_outcomes,
    high_activity_examples,
    join_with_next_hour,
)
from gridtide.operators.risk import score_requests
from gridtide.plans.alerting import ANOMALY_SCORES, score_anomalies
from gridtide.plans.feature_store import FEATURE_TABLE, build_features
from gridtide.plans.scoring import score_risk
from gridtide.plans.training import MODEL, train_on_examples
from gridtide.sinks.model_store import load_model
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sources.tables import Source, read_hourly, read_table

logger = logging.getLogger(__name__)

Stage = Literal["features", "train", "anomalies", "check", "score"]


def _smoke_test_model(
    spark: SparkSession, features: Source, model: Source
) -> JobResult:
    """Reload the model and score one row, so that a broken model fails before the whole table is scored."""
    scored_sample = score_requests(
        read_table(spark, features).limit(1), load_model(spark, model)
    )
    row = scored_sample.first()
    require(
        row is not None and row.risk_score is not None,
        f"the saved model could not score {row}",
    )
    return JobResult(scored_sample, row.asDict())


def run_learning(
    spark: SparkSession,
    hourly: Source,
    workspace: str,
    only: Stage | None = None,
    skip_features: bool = False,
    skip_anomalies: bool = False,
    kind: Literal["logistic", "tree"] = "logistic",
) -> JobResult:
    """Build features, train a model, score anomalies, smoke test the saved model and publish risk scores.

    ``only`` runs a single stage. If a stage is skipped, its last published output is reused; if no anomaly
    scores exist, the risk table is published without them. The run stops at the first failed stage.
    Return the last stage's table with the reports of all executed stages.
    """
    hourly_df = read_hourly(spark, hourly)
    features_path = f"{workspace}/features/{FEATURE_TABLE}"
    model_path = f"{workspace}/training/{MODEL}"
    anomalies_folder = OutputFolder(spark, f"{workspace}/anomalies")

    def train() -> JobResult:
        features = read_table(spark, features_path)
        examples = high_activity_examples(
            hourly_df,
            paired=join_with_next_hour(features, hourly_df),
            stored=has_outcomes(features),
        )
        return train_on_examples(examples, f"{workspace}/training", kind)

    stages = {
        "features": lambda: build_features(
            spark, hourly_df, f"{workspace}/features", with_outcomes=True
        ),
        "train": train,
        "anomalies": lambda: score_anomalies(spark, hourly_df, anomalies_folder.path),
        "check": lambda: _smoke_test_model(spark, features_path, model_path),
        "score": lambda: score_risk(
            spark,
            features_path,
            model_path,
            f"{workspace}/risk",
            anomalies_folder.find(ANOMALY_SCORES),
        ),
    }
    if only is not None and only not in stages:
        raise ValueError(f"unknown stage {only}; choose from {', '.join(stages)}")
    skip_flags = {"features": skip_features, "anomalies": skip_anomalies}
    reports = {}
    for name in (
        [only] if only else [name for name in stages if not skip_flags.get(name)]
    ):
        logger.info("learning stage: %s", name)
        result = stages[name]()
        reports[name] = result.report
    return JobResult(result.table, reports, result.path)
