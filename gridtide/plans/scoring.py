"""Batch and request scoring with a saved risk model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.concurrency import run_concurrently
from gridtide.operators.features import with_features
from gridtide.operators.risk import (
    aggregate_daily_risk,
    rank_for_attention,
    score_requests,
    validate_scores,
    with_risk_scores,
)
from gridtide.schema import FEATURES, HOURLY_KEY
from gridtide.sinks.model_store import load_model
from gridtide.sinks.releases import JobResult, OutputFolder
from gridtide.sources.tables import (
    Source,
    read_hourly,
    read_table,
    require_columns,
    with_types,
)

RISK_SCORES = "risk_scores"

_KEY_TYPES = {"grid_id": "bigint", "ts": "timestamp_ntz"}
_ANOMALY_TYPES = {"anomaly_score": "double", "direction": "string"}


def score_risk(
    spark: SparkSession,
    features: Source,
    model: Source,
    output: str,
    anomalies: Source | None = None,
) -> JobResult:
    """Score every feature row with the latest saved model, validate the scores and publish the risk table.

    Anomaly scores are optional. They are joined from ``anomalies`` if given, otherwise passed through
    from ``features`` if present.
    """
    risk_model = load_model(spark, model)
    df = read_table(spark, features).withColumnRenamed("feature_timestamp", "ts")
    # Score before the join so that each row carries one score instead of six feature columns.
    df = with_risk_scores(
        with_types(df, _KEY_TYPES | dict.fromkeys(FEATURES, "double")), risk_model
    )
    if anomalies is not None:
        column_types = _KEY_TYPES | _ANOMALY_TYPES
        anomalies_df = with_types(read_table(spark, anomalies), column_types).select(
            *column_types
        )
        df = df.drop(*_ANOMALY_TYPES).join(anomalies_df, list(HOURLY_KEY), "left")
    anomaly_columns = (
        ["anomaly_score", F.col("direction").alias("anomaly_direction")]
        if "anomaly_score" in df.columns
        else []
    )
    output_df = df.select(
        *HOURLY_KEY, "risk_score", "risk_level", "model_version", *anomaly_columns
    )
    with OutputFolder(spark, output).release() as release:
        scores = release.write_dated(RISK_SCORES, output_df)
        level_counts, priority_rows = run_concurrently(
            spark, lambda: validate_scores(scores), rank_for_attention(scores).collect
        )
        release.report(
            model_version=risk_model.version,
            rows_per_level=level_counts,
            needs_attention=[row.asDict() for row in priority_rows],
        )
    return release.result(scores)


def publish_daily_risk(
    spark: SparkSession, hourly: Source, model: Source, output: str
) -> JobResult:
    """Publish one risk row per cell and day for the dashboard."""
    scores = with_risk_scores(
        with_features(read_hourly(spark, hourly)), load_model(spark, model)
    )
    return OutputFolder(spark, output).publish(
        "daily_risk", aggregate_daily_risk(scores)
    )


def answer_risk_requests(
    spark: SparkSession, requests: Source, model: Source
) -> DataFrame:
    """Validate the features of each request and score the valid requests with the latest saved model."""
    requests_df = read_table(spark, requests)
    require_columns(requests_df, FEATURES)
    typed_df = requests_df.withColumns(
        {name: F.col(name).try_cast("double") for name in FEATURES}
    )
    return score_requests(typed_df, load_model(spark, model))
