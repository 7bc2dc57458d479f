"""Training sets and model training. Training queries return no rows if the training set is missing a class."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from gridtide.errors import UntrainableError
from gridtide.operators.examples import (
    LabellingConfig,
    describe_splits,
    high_activity_examples,
    pair_with_next_hour,
)
from gridtide.operators.models import MODEL_KINDS, get_feature_weights, evaluate, fit
from gridtide.plans.learning_run import run_learning
from gridtide.plans.training import compare_model_kinds, report_splits, train_model
from gridtide.queries.inputs import load_hourly
from gridtide.sinks.model_store import load_all_models, load_model, save_model
from gridtide.sinks.scratch import create_scratch_folder
from gridtide.sources.tables import load_table

Query = Callable[[SparkSession, str], DataFrame]

_PREDICTION_SCHEMA = "grid_id bigint, feature_timestamp timestamp_ntz, {label} int, risk_score double, predicted int"


def _empty_if_untrainable(schema: str) -> Callable[[Query], Query]:
    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except UntrainableError:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator


def next_hour_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's features with the next hour's high-activity label and a chronological train/test split."""
    examples = high_activity_examples(load_hourly(spark, data_dir))
    report_splits(examples)
    return examples.rows


def train_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's class balance and time range, using a label threshold from the training period only."""
    hourly = load_hourly(spark, data_dir)
    examples = high_activity_examples(
        hourly, LabellingConfig(threshold_from_train=True), pair_with_next_hour(hourly)
    )
    return describe_splits(examples)


@_empty_if_untrainable(_PREDICTION_SCHEMA.format(label="high_activity"))
def train_logistic_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model for next-hour high activity, and return its test predictions."""
    return train_model(
        spark, load_hourly(spark, data_dir), create_scratch_folder(spark, "model")
    ).table


@_empty_if_untrainable(_PREDICTION_SCHEMA.format(label="high_activity"))
def train_tree_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a decision tree for next-hour high activity, and return its test predictions."""
    return train_model(
        spark,
        load_hourly(spark, data_dir),
        create_scratch_folder(spark, "model"),
        kind="tree",
    ).table


@_empty_if_untrainable(_PREDICTION_SCHEMA.format(label="rule_label"))
def train_rule_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic model for next-hour high-activity rule alerts, and return its test predictions."""
    return train_model(
        spark,
        load_hourly(spark, data_dir),
        create_scratch_folder(spark, "model"),
        label="rule",
    ).table


@_empty_if_untrainable(
    "model_type string, train_rows bigint, test_rows bigint, base_rate double, tp bigint, tn bigint, fp bigint, "
    "fn bigint, accuracy double, precision double, recall double, leakage_warning boolean"
)
def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic regression and decision tree models on the test set."""
    metrics = compare_model_kinds(high_activity_examples(load_hourly(spark, data_dir)))
    leading_columns = ("model_type", "train_rows", "test_rows", "base_rate")
    return metrics.select(*leading_columns, *metrics.drop(*leading_columns).columns)


@_empty_if_untrainable(
    "model_type string, feature string, weight double, intercept double, rank int"
)
def model_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload each model type, and return its feature weights ranked largest first."""
    examples = high_activity_examples(load_hourly(spark, data_dir))
    models_dir = create_scratch_folder(spark, "models")
    for kind in MODEL_KINDS:
        save_model(
            spark, fit(kind, examples.train, examples.label), f"{models_dir}/{kind}"
        )
    return get_feature_weights(
        spark, [load_model(spark, f"{models_dir}/{kind}") for kind in MODEL_KINDS]
    )


def stored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the latest test period to check for performance degradation."""
    models = {
        model.version: model
        for model in load_all_models(spark, load_table(spark, data_dir, "risk_models"))
    }
    examples = high_activity_examples(load_hourly(spark, data_dir))
    return evaluate(models, examples.test, examples.label).withColumnRenamed(
        "model", "model_version"
    )


@_empty_if_untrainable(
    "grid_id bigint, ts timestamp_ntz, risk_score double, risk_level string, model_version string, "
    "anomaly_score double, anomaly_direction string"
)
def ml_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ML pipeline, from features through training and scoring, and return the published risk table."""
    return run_learning(
        spark, load_hourly(spark, data_dir), create_scratch_folder(spark, "learning")
    ).table
