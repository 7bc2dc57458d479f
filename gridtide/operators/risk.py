"""Risk scores and levels, and the reports built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.labels import first_label, is_true
from gridtide.functions.measures import is_finite
from gridtide.functions.times import date_of
from gridtide.operators.checks import require_unique_and_count, require
from gridtide.operators.features import invalid_feature_names
from gridtide.operators.frames import fill_missing_labels
from gridtide.operators.models import RiskModel
from gridtide.operators.ranking import top_n
from gridtide.schema import FEATURES, HOURLY_KEY

HIGH = "HIGH"
ATTENTION = "ATTENTION"
NORMAL = "NORMAL"
RISK_LEVELS = (HIGH, ATTENTION, NORMAL)
# Minimum score (inclusive) for each risk level.
RISK_LEVEL_THRESHOLDS = {HIGH: 0.7, ATTENTION: 0.4}
# Weights of the risk and anomaly scores in the attention score, which prioritizes operator review.
RISK_WEIGHT, ANOMALY_WEIGHT = 0.6, 0.4


def risk_level() -> Column:
    return first_label(
        {
            level: F.col("risk_score") >= threshold
            for level, threshold in RISK_LEVEL_THRESHOLDS.items()
        },
        NORMAL,
    )


def with_risk_scores(features_df: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_score``, ``risk_level`` and ``model_version`` to a DataFrame with the six feature columns."""
    scored_df = model.with_risk_score(features_df)
    return scored_df.withColumns(
        {"risk_level": risk_level(), "model_version": F.lit(model.version)}
    )


def score_requests(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    """Score caller-supplied feature rows. Rows with ``errors`` are returned unscored and do not affect other rows."""
    share_out_of_range = is_finite("internet_share") & ~F.col("internet_share").between(
        0, 1
    )
    validated_df = requests_df.withColumns(
        {"errors": invalid_feature_names(), "share_warning": share_out_of_range}
    )
    is_valid = F.array_size("errors") == 0
    # The tree model rejects nulls, so fill them with zeros for scoring and null out the results of invalid rows.
    scored_df = with_risk_scores(validated_df.fillna(0, list(FEATURES)), model)
    return scored_df.select(
        *(name for name in requests_df.columns if name not in FEATURES),
        "errors",
        "share_warning",
        F.when(is_valid, F.round("risk_score", 4)).alias("risk_score"),
        F.when(is_valid, F.col("risk_level")).alias("risk_level"),
        F.when(is_valid, F.col("model_version")).alias("model_version"),
    )


def validate_scores(scores: DataFrame) -> dict[str, int]:
    """Require a score in [0, 1] on every row and one row per cell and hour; return the row count per level."""
    level_conditions = {level: F.col("risk_level") == level for level in RISK_LEVELS}
    is_invalid = ~is_true(F.col("risk_score").between(0, 1))
    counts = require_unique_and_count(
        scores, HOURLY_KEY, "the risk table", invalid=is_invalid, **level_conditions
    )
    require(
        counts["invalid"] == 0,
        f"{counts['invalid']} risk scores are missing or outside 0 to 1",
    )
    return {level: counts[level] for level in RISK_LEVELS}


def count_by_risk_level(scores: DataFrame) -> DataFrame:
    """Count the cell-hours and distinct cells at each of the three risk levels."""
    per_cell_df = scores.groupBy("grid_id", "risk_level").count()
    counts_df = per_cell_df.groupBy("risk_level").agg(
        F.sum("count").alias("grid_hours"), F.count("*").alias("grids")
    )
    return fill_missing_labels(counts_df, "risk_level", RISK_LEVELS)


def aggregate_daily_risk(scores: DataFrame) -> DataFrame:
    """Return the latest and peak risk scores per cell and date."""
    daily_df = scores.groupBy("grid_id", date_of("ts").alias("activity_date")).agg(
        F.max("ts").alias("scored_ts"),
        F.max_by("risk_score", "ts").alias("risk_score"),
        F.max("risk_score").alias("peak_risk_score"),
    )
    return daily_df.select(
        "grid_id",
        "activity_date",
        "scored_ts",
        "risk_score",
        risk_level().alias("risk_level"),
        "peak_risk_score",
    )


def attention_score() -> Column:
    return RISK_WEIGHT * F.col("risk_score") + ANOMALY_WEIGHT * F.col("anomaly_score")


def rank_for_attention(scores: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top elevated-risk cell-hours by attention score, or by risk score if ``anomaly_score`` is absent."""
    elevated_df = scores.filter(F.col("risk_score") >= RISK_LEVEL_THRESHOLDS[ATTENTION])
    if "anomaly_score" in scores.columns:
        scored_df = elevated_df.fillna(0, ["anomaly_score"]).withColumn(
            "attention_score", attention_score()
        )
    else:
        scored_df = elevated_df.withColumns(
            {"anomaly_score": F.lit(0.0), "attention_score": F.col("risk_score")}
        )
    candidates_df = scored_df.select(
        *HOURLY_KEY, "risk_score", "risk_level", "anomaly_score", "attention_score"
    )
    return top_n(candidates_df, limit, F.desc("attention_score"), *HOURLY_KEY)
