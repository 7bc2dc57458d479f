"""Queries that score risk with the latest saved model."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.anomalies import with_anomaly_scores
from gridtide.operators.features import with_features
from gridtide.operators.risk import (
    count_by_risk_level,
    rank_for_attention,
    with_risk_scores,
)
from gridtide.plans.daily_scoring import score_new_days
from gridtide.plans.scoring import answer_risk_requests, publish_daily_risk, score_risk
from gridtide.queries.inputs import load_hourly, load_latest_model, load_raw
from gridtide.sinks.scratch import create_scratch_folder
from gridtide.sources.tables import load_table, table_path


def batch_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the risk score, risk level and anomaly score for each cell-hour."""
    features = with_features(with_anomaly_scores(load_hourly(spark, data_dir)))
    return score_risk(
        spark,
        features,
        load_table(spark, data_dir, "risk_models"),
        create_scratch_folder(spark, "risk"),
    ).table


def attention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cell-hours for operator review, ranked by combined risk and anomaly scores."""
    features = with_features(with_anomaly_scores(load_hourly(spark, data_dir)))
    return rank_for_attention(
        with_risk_scores(features, load_latest_model(spark, data_dir))
    )


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cell-hours and cells at each risk level."""
    return count_by_risk_level(
        with_risk_scores(
            with_features(load_hourly(spark, data_dir)),
            load_latest_model(spark, data_dir),
        )
    )


def daily_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the end-of-day and peak risk for each cell and day."""
    models = load_table(spark, data_dir, "risk_models")
    return publish_daily_risk(
        spark,
        load_hourly(spark, data_dir),
        models,
        create_scratch_folder(spark, "risk"),
    ).table


def risk_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its risk score, or with the names of its invalid features."""
    models = load_table(spark, data_dir, "risk_models")
    return answer_risk_requests(spark, table_path(data_dir, "risk_requests"), models)


def daily_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new day in the raw records and return the risk table with daily attention ranks."""
    records = load_raw(spark, data_dir)
    history = load_hourly(spark, data_dir)
    models = load_table(spark, data_dir, "risk_models")
    return score_new_days(
        spark, records, history, models, create_scratch_folder(spark, "daily-scores")
    ).table
