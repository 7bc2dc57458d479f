"""Compute and compare the three signals: rule alerts, model risk and anomaly scores.

All three use windows partitioned by cell, so they are added to the same rows after one shuffle, with no join
between them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.operators.alerts import (
    ALERT_TYPES,
    HIGH_ACTIVITY,
    apply_activity_floor,
    with_rule_flags,
)
from gridtide.operators.anomalies import ANOMALY_THRESHOLD, with_anomaly_scores
from gridtide.operators.features import with_features
from gridtide.operators.models import PREDICTION_THRESHOLD, RiskModel
from gridtide.operators.ranking import top_n_per_group
from gridtide.operators.risk import attention_score
from gridtide.schema import HOURLY_KEY
from gridtide.sinks.scratch import materialize

# Signal comparisons use a much lower threshold than anomaly investigations.
ANOMALY_FLAG_THRESHOLD = 0.3
TRIAL_THRESHOLD = 2.1


def with_signals(hourly: DataFrame, model: RiskModel) -> DataFrame:
    """Add the rule flags, the anomaly score and the risk score to every row."""
    return model.with_risk_score(
        with_features(
            with_rule_flags(with_anomaly_scores(hourly), apply_activity_floor(hourly))
        )
    )


def compare_signals(signals: DataFrame) -> DataFrame:
    """Return the three flags and an AGREE or DISAGREE verdict for each cell-hour with an anomaly score."""
    flags = {
        "anomaly_flag": F.col("anomaly_score") > ANOMALY_FLAG_THRESHOLD,
        "rule_flag": F.col(HIGH_ACTIVITY),
        "model_flag": F.col("risk_score") > PREDICTION_THRESHOLD,
    }
    verdict = F.when(F.least(*flags) == F.greatest(*flags), "AGREE").otherwise(
        "DISAGREE"
    )
    scored = signals.filter(F.col("anomaly_score").isNotNull()).withColumns(flags)
    return scored.select(*HOURLY_KEY, "anomaly_score", *flags, verdict.alias("verdict"))


def count_agreement(comparison: DataFrame) -> DataFrame:
    """Return a single row of agreement counts, for all three flags and for each pair."""
    anomaly_flag = F.col("anomaly_flag")
    rule_flag = F.col("rule_flag")
    model_flag = F.col("model_flag")
    return comparison.agg(
        F.count("*").alias("compared_rows"),
        F.count_if(F.col("verdict") == "AGREE").alias("all_agree"),
        F.count_if(rule_flag == model_flag).alias("rule_model_agree"),
        F.count_if(rule_flag == anomaly_flag).alias("rule_anomaly_agree"),
        F.count_if(anomaly_flag == model_flag).alias("anomaly_model_agree"),
    )


def _explode_thresholds(df: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    return df.select("*", F.explode(threshold_map).alias("setting", "threshold"))


def sweep_threshold(
    hourly: DataFrame,
    model: RiskModel,
    current_threshold: float = ANOMALY_THRESHOLD,
    trial_threshold: float = TRIAL_THRESHOLD,
    limit: int = 20,
) -> DataFrame:
    """Compute hourly flag counts, rule agreement and top-N overlap for the current and trial anomaly thresholds.

    Use this to assess a threshold change before applying it: how many more flags it raises, how many have no
    matching rule alert, and how many of the operators' current top cells remain in the top N.
    """
    thresholds = {"current": float(current_threshold), "trial": float(trial_threshold)}
    score = F.col("anomaly_score")
    group_cols = ["ts", "setting"]
    candidates = materialize(
        with_signals(hourly, model)
        .filter(score > min(current_threshold, trial_threshold))
        .select(
            *HOURLY_KEY,
            score,
            attention_score().alias("attention"),
            F.greatest(*ALERT_TYPES).alias("alerted")
        )
    )
    flagged = _explode_thresholds(candidates, thresholds).filter(
        score > F.col("threshold")
    )
    counts = flagged.groupBy(*group_cols).agg(
        F.count("*").alias("flagged"), F.count_if("alerted").alias("corroborated")
    )
    top_cells = top_n_per_group(
        flagged, group_cols, limit, F.desc("attention"), "grid_id"
    )
    current_top_cells = top_cells.filter(F.col("setting") == "current").select(
        *HOURLY_KEY
    )
    overlap = (
        top_cells.join(current_top_cells, list(HOURLY_KEY), "left_semi")
        .groupBy(*group_cols)
        .agg(F.count("*").cast("int").alias("list_overlap"))
    )
    return (
        _explode_thresholds(hourly.select("ts").distinct(), thresholds)
        .join(
            counts.withColumn("agreement", F.col("corroborated") / F.col("flagged")),
            group_cols,
            "left",
        )
        .join(overlap, group_cols, "left")
        .fillna(0, ["flagged", "corroborated", "list_overlap"])
    )
