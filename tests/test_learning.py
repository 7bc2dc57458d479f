"""Compare trained models with an exact solver and a naive baseline on held-out rows."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridtide.errors import DataQualityError, MissingInputError
from gridtide.operators.examples import (
    LabellingConfig,
    describe_splits,
    high_activity_examples,
)
from gridtide.operators.models import fit
from gridtide.plans.learning_run import run_learning
from gridtide.plans.training import MODEL, train_model
from gridtide.queries import learning
from gridtide.queries.catalog import sql_definition
from gridtide.queries.inputs import load_hourly
from gridtide.schema import FEATURES
from gridtide.sinks.model_store import load_model
from tests.builders import arrow_table, at, hourly_table, collect_sorted_rows
from tests.comparison import connect

KEY = ["grid_id", "feature_timestamp"]


def run_reference_query(folder: str, query_name: str) -> pd.DataFrame:
    return connect(folder).sql(sql_definition(query_name)).df()


def design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(FEATURES)]])


def probability(df: pd.DataFrame, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -design_matrix(df) @ coefficients))


class LogLossObjective:
    """Class-balanced, L2-regularised log loss on the training split, with a damped Newton solver."""

    def __init__(self, examples: pd.DataFrame, label: str):
        self.train = examples[examples.split == "train"]
        self.y = self.train[label].to_numpy(float)
        self.weights = len(self.y) / (
            2 * np.where(self.y == 1, self.y.sum(), len(self.y) - self.y.sum())
        )

    def __call__(self, coefficients: np.ndarray) -> float:
        margins = (2 * self.y - 1) * (design_matrix(self.train) @ coefficients)
        return (
            self.weights @ np.logaddexp(0, -margins)
            + coefficients[1:] @ coefficients[1:] / 2
        )

    def minimiser(self) -> np.ndarray:
        x, penalty, coef = (
            design_matrix(self.train),
            np.diag([0.0] + [1.0] * len(FEATURES)),
            np.zeros(1 + len(FEATURES)),
        )
        for _ in range(80):
            p = probability(self.train, coef)
            r_factor = np.linalg.qr(
                np.vstack([x * np.sqrt(self.weights * p * (1 - p))[:, None], penalty]),
                mode="r",
            )
            gradient = x.T @ (self.weights * (p - self.y)) + penalty @ coef
            step = np.linalg.solve(r_factor, np.linalg.solve(r_factor.T, gradient))
            coef = min((coef - step / 2**halvings for halvings in range(30)), key=self)
        return coef


def assert_near_minimiser(
    scores: pd.DataFrame, features: pd.DataFrame, objective: LogLossObjective
) -> None:
    joined = features.merge(scores, validate="one_to_one")
    assert len(joined) == len(features) == len(scores)
    assert (
        np.mean(
            abs(joined.risk_score - probability(joined, objective.minimiser())) <= 0.02
        )
        >= 0.99
    )


def balanced_accuracy(actual: pd.Series, predicted: pd.Series) -> float:
    return (actual == predicted).groupby(actual).mean().mean()


@pytest.fixture(scope="module", params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_logistic_model_matches_exact_solver(spark, folder):
    examples = run_reference_query(folder, "next_hour_training_set")
    scores = learning.train_logistic_risk_model(spark, folder).toPandas()
    assert_near_minimiser(
        scores,
        examples[examples.split == "test"],
        LogLossObjective(examples, "high_activity"),
    )
    assert (scores.predicted == (scores.risk_score > 0.5)).all()


def test_rule_label_model_matches_exact_solver(spark, folder):
    alerts = run_reference_query(folder, "rule_alert_job").query(
        "alert_type == 'HIGH_ACTIVITY'"
    )
    examples = run_reference_query(folder, "next_hour_training_set").merge(
        alerts.rename(columns={"ts": "label_timestamp"}), how="left"
    )
    examples["rule_label"] = examples.alert_type.notna().astype(int)
    scores = learning.train_rule_label_model(spark, folder).toPandas()
    assert_near_minimiser(
        scores,
        examples[examples.split == "test"],
        LogLossObjective(examples, "rule_label"),
    )


def test_tree_is_comparable_to_naive_baseline_and_reloads_unchanged(
    spark, folder, tmp_path
):
    result = train_model(
        spark, load_hourly(spark, folder), tmp_path / "my models", kind="tree"
    )
    test_df = run_reference_query(folder, "next_hour_training_set").query(
        "split == 'test'"
    )
    scored = test_df.merge(result.table.toPandas())
    naive_pred = scored.avg_activity >= result.report["splits"]["test"]["threshold"]
    assert len(scored) == len(test_df) == result.report["test_rows"]
    assert (
        balanced_accuracy(scored.high_activity, scored.predicted)
        >= balanced_accuracy(scored.high_activity, naive_pred) - 0.05
    )
    assert scored.risk_score.nunique() <= 32
    assert result.report["accuracy"] == pytest.approx(
        (scored.predicted == scored.high_activity).mean()
    )
    reloaded = load_model(spark, tmp_path / "my models" / MODEL)
    rescored = reloaded.with_risk_score(spark.createDataFrame(scored[list(FEATURES)]))
    assert rescored.toPandas().risk_score.tolist() == scored.risk_score.tolist()


def test_classifier_evaluation_metrics_are_consistent(spark, folder):
    examples = run_reference_query(folder, "next_hour_training_set")
    test_df = examples[examples.split == "test"]
    metrics = {
        row.model_type: row
        for row in learning.classifier_evaluation(spark, folder).collect()
    }
    assert set(metrics) == {"logistic", "tree"}
    for row in metrics.values():
        assert (row.train_rows, row.test_rows) == (
            len(examples) - len(test_df),
            len(test_df),
        )
        assert (row.tp + row.fn, row.tp + row.tn + row.fp + row.fn) == (
            test_df.high_activity.sum(),
            len(test_df),
        )
        assert (row.precision, row.recall) == (
            row.tp / (row.tp + row.fp),
            row.tp / (row.tp + row.fn),
        )
        assert row.accuracy > 1 - row.base_rate
    exact_pred = (
        probability(test_df, LogLossObjective(examples, "high_activity").minimiser())
        > 0.5
    )
    assert metrics["logistic"].accuracy == pytest.approx(
        (exact_pred == test_df.high_activity).mean(), abs=0.002
    )


def test_saved_weights_minimise_the_objective_and_are_ranked(spark, folder):
    weights = (
        learning.model_feature_weights(spark, folder)
        .toPandas()
        .set_index(["model_type", "feature"])
    )
    objective = LogLossObjective(
        run_reference_query(folder, "next_hour_training_set"), "high_activity"
    )
    logistic = weights.loc["logistic"]
    tree = weights.loc["tree"]
    saved_coef = np.array(
        [logistic.intercept.iloc[0], *logistic.weight[list(FEATURES)]]
    )
    assert objective(saved_coef) <= 1.001 * objective(objective.minimiser())
    assert (tree.weight.sum(), tree.weight.min() >= 0, tree.intercept.isna().all()) == (
        pytest.approx(1),
        True,
        True,
    )
    for model in (logistic, tree):
        assert model.sort_values("rank").weight.abs().is_monotonic_decreasing
        assert sorted(model["rank"]) == [1, 2, 3, 4, 5, 6]


def test_full_run_scores_every_row_with_reloaded_model(spark, folder):
    scores = (
        learning.ml_full_run(spark, folder)
        .toPandas()
        .rename(columns={"ts": "feature_timestamp"})
    )
    objective = LogLossObjective(
        run_reference_query(folder, "next_hour_training_set"), "high_activity"
    )
    assert_near_minimiser(
        scores, run_reference_query(folder, "feature_table_job"), objective
    )
    expected = run_reference_query(folder, "batch_risk_scoring").sort_values(
        ["grid_id", "ts"]
    )
    np.testing.assert_allclose(
        scores.sort_values(KEY).anomaly_score, expected.anomaly_score
    )
    assert set(scores.model_version) == {"1.0"}


@pytest.fixture
def separable(spark):
    return hourly_table(
        spark,
        {cell: [10.0**cell + hour % 5 for hour in range(96)] for cell in range(1, 5)},
    )


def test_stages_run_individually_and_resume_from_saved_outputs(
    spark, separable, tmp_path, caplog
):
    with pytest.raises(MissingInputError):
        run_learning(spark, separable, tmp_path, only="train")
    assert list(run_learning(spark, separable, tmp_path, only="features").report) == [
        "features"
    ]
    result = run_learning(
        spark, separable, tmp_path, skip_features=True, skip_anomalies=True, kind="tree"
    )
    assert list(result.report) == ["train", "check", "score"]
    assert result.report["score"]["rows_per_level"] == {
        "HIGH": 96,
        "ATTENTION": 0,
        "NORMAL": 288,
    }
    assert len(result.report["score"]["needs_attention"]) == 20
    assert "anomaly_score" not in result.table.columns
    assert "look for leakage" in caplog.text


def test_fit_rejects_non_finite_features(separable):
    train_df = high_activity_examples(separable).train.withColumn(
        "variability", F.lit(float("nan"))
    )
    with pytest.raises(DataQualityError, match="NaN"):
        fit("logistic", train_df, "high_activity")


def test_train_test_cutoff_is_configurable(separable):
    splits = describe_splits(
        high_activity_examples(separable, LabellingConfig(cut=at(10)))
    )
    ranges = collect_sorted_rows(splits, "split", "first_label_ts", "last_label_ts")
    assert ranges == [("test", at(10), at(95)), ("train", at(1), at(9))]


@pytest.mark.parametrize(
    "query",
    [
        learning.train_tree_risk_model,
        learning.classifier_evaluation,
        learning.ml_full_run,
    ],
)
def test_single_class_input_returns_no_rows(spark, tmp_path, query):
    rows = [(1, at(hour), 1.0, 1.0, 1.0, 1.0, 1.0) for hour in range(96)]
    pq.write_table(
        arrow_table("hourly_history", rows), tmp_path / "hourly_history.parquet"
    )
    assert query(spark, str(tmp_path)).collect() == []
