import pytest
from pyspark.sql import functions as F

from gridtide.errors import DataQualityError, MissingInputError
from gridtide.operators.anomalies import anomaly_table
from gridtide.operators.features import feature_table
from gridtide.operators.frames import single_row
from gridtide.operators.models import LogisticModel, with_prediction
from gridtide.operators.risk import risk_level
from gridtide.plans.scoring import answer_risk_requests, score_risk
from gridtide.schema import FEATURES
from gridtide.sinks.releases import OutputFolder
from tests.builders import at, hourly_table, collect_sorted_rows, table


@pytest.fixture
def hourly(spark):
    return hourly_table(spark, {1: [4.0, 40.0], 2: [400.0]})


@pytest.fixture
def models(spark):
    return table(
        spark, "risk_models", [("a", at(0), -2.0, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0)]
    )


@pytest.mark.parametrize(
    ("score", "level"),
    [(0.3999, "NORMAL"), (0.4, "ATTENTION"), (0.6999, "ATTENTION"), (0.7, "HIGH")],
)
def test_risk_level_lower_bounds_are_inclusive(spark, score, level):
    assert (
        single_row(spark, risk_score=F.lit(score)).select(risk_level()).first()[0]
        == level
    )


def test_risk_score_handles_overflowing_terms_with_opposite_signs(spark):
    model = LogisticModel(
        "a",
        0.0,
        dict.fromkeys(FEATURES, 0.0) | {"avg_activity": 30.0, "variability": -20.0},
    )
    assert (
        model.with_risk_score(
            single_row(spark, **dict.fromkeys(FEATURES, F.lit(1e308)))
        )
        .first()
        .risk_score
        == 1.0
    )


def test_scoring_joins_anomaly_scores_and_reports_summary(
    spark, hourly, models, tmp_path
):
    result = score_risk(
        spark, feature_table(hourly), models, tmp_path, anomaly_table(hourly)
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            result.table, "grid_id", "ts", "risk_level", "anomaly_direction"
        )
    ] == [
        ("NORMAL", "LOW"),
        ("ATTENTION", "HIGH"),
        ("HIGH", None),
    ]
    assert result.report["rows_per_level"] == {"HIGH": 1, "ATTENTION": 1, "NORMAL": 1}
    assert [row["grid_id"] for row in result.report["needs_attention"]] == [1, 2]


def test_invalid_scores_are_not_published(spark, hourly, models, tmp_path):
    features = feature_table(hourly)
    for invalid_df in (
        features.union(features),
        features.withColumn("peak_ratio", F.lit(None).cast("double")),
    ):
        with pytest.raises(DataQualityError):
            score_risk(spark, invalid_df, models, tmp_path)
    assert OutputFolder(spark, tmp_path).current() == []


def test_scoring_requires_model_and_all_feature_columns(
    spark, hourly, models, tmp_path
):
    for missing_model in (models.limit(0), tmp_path / "model"):
        with pytest.raises(MissingInputError):
            score_risk(spark, feature_table(hourly), missing_model, tmp_path)
    with pytest.raises(MissingInputError, match="active_hours, variability"):
        answer_risk_requests(
            spark, feature_table(hourly).drop("variability", "active_hours"), models
        )


def test_csv_requests_are_scored_and_invalid_values_are_flagged(
    spark, models, tmp_path
):
    (tmp_path / "requests.csv").write_text(
        f"request_id,{','.join(FEATURES)}\n1,20,0,24,1,0,1.5\n2,many,0,25,1,0,0\n"
    )
    responses = answer_risk_requests(spark, tmp_path / "requests.csv", models)
    assert collect_sorted_rows(responses) == [
        ("1", [], True, 0.5, "ATTENTION", "a"),
        ("2", ["avg_activity", "active_hours"], False, None, None, None),
    ]


def test_log_odds_just_above_zero_predict_high_activity(spark):
    features = spark.range(1).withColumns(dict.fromkeys(FEATURES, F.lit(1.0)))
    models = (
        LogisticModel("1", intercept, dict.fromkeys(FEATURES, 0.0))
        for intercept in (1e-17, 0.0)
    )
    assert [with_prediction(features, model).first().predicted for model in models] == [
        1,
        0,
    ]
