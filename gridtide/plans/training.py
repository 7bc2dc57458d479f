"""Train, evaluate and save risk models."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.concurrency import run_concurrently
from gridtide.operators.examples import (
    DEFAULT_LABELLING,
    Examples,
    LabellingConfig,
    describe_splits,
    high_activity_examples,
    rule_examples,
)
from gridtide.operators.models import (
    DEFAULT_VERSION,
    MODEL_KINDS,
    get_feature_weights,
    evaluate,
    fit,
    with_prediction,
)
from gridtide.sinks.model_store import load_model, save_model
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sources.tables import Source, read_hourly

logger = logging.getLogger(__name__)

MODEL = "model"

_EXAMPLE_BUILDERS = {"high_activity": high_activity_examples, "rule": rule_examples}


def report_splits(examples: Examples) -> dict[str, dict]:
    """Log and return the threshold, class balance and time range of the train and test splits."""
    split_stats = {
        row.split: row.asDict() for row in describe_splits(examples).collect()
    }
    logger.info("examples labelled %s: %s", examples.label, split_stats)
    return split_stats


def train_on_examples(
    examples: Examples, output: str, kind: str, version: str = DEFAULT_VERSION
) -> JobResult:
    """Fit a model on the train split, evaluate it on the test split and publish it.

    The result contains the test set predictions.
    """
    spark = examples.rows.sparkSession
    model, split_stats = run_concurrently(
        spark,
        lambda: fit(kind, examples.train, examples.label, version),
        lambda: report_splits(examples),
    )
    metrics = evaluate({kind: model}, examples.test, examples.label).first().asDict()
    if metrics["leakage_warning"]:
        logger.warning(
            "a test accuracy of %.3f is suspiciously high; look for leakage",
            metrics["accuracy"],
        )
    with OutputFolder(spark, output).release() as release:
        save_model(spark, model, release.new_folder(MODEL))
        release.report(**metrics, weights=model.weights, splits=split_stats)
    predictions = with_prediction(examples.test, model)
    return release.result(
        predictions.select(
            "grid_id", "feature_timestamp", examples.label, "risk_score", "predicted"
        )
    )


def train_model(
    spark: SparkSession,
    hourly: Source,
    output: str,
    kind: Literal["logistic", "tree"] = "logistic",
    label: Literal["high_activity", "rule"] = "high_activity",
    labelling: LabellingConfig = DEFAULT_LABELLING,
    version: str = DEFAULT_VERSION,
) -> JobResult:
    """Train a classifier to predict high activity, or a high-activity rule alert, in a cell's next hour.

    The train/test split is chronological. Raises ``UntrainableError`` if the training set is missing a class.
    """
    if label not in _EXAMPLE_BUILDERS:
        raise ValueError(f"unknown label: {label}")
    examples = _EXAMPLE_BUILDERS[label](read_hourly(spark, hourly), labelling)
    return train_on_examples(examples, output, kind, version)


def describe_model(spark: SparkSession, model: Source) -> DataFrame:
    """Return the model type and feature weights of the latest saved model."""
    return get_feature_weights(spark, [load_model(spark, model)])


def compare_model_kinds(examples: Examples) -> DataFrame:
    """Fit each model type on the same training set and return the test metrics for each."""
    models = {kind: fit(kind, examples.train, examples.label) for kind in MODEL_KINDS}
    metrics = evaluate(models, examples.test, examples.label).withColumnRenamed(
        "model", "model_type"
    )
    return metrics.withColumn(
        "train_rows", F.lit(examples.train.count()).cast("bigint")
    )
