"""Queries that compare the rule, model and anomaly signals."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.evidence import gather_evidence, classify_severity
from gridtide.operators.signals import (
    compare_signals,
    count_agreement,
    sweep_threshold,
    with_signals,
)
from gridtide.queries.ingestion import area_health_state
from gridtide.queries.inputs import load_cells, load_hourly, load_latest_model


def signal_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule, model and anomaly flags for each cell-hour, marking disagreements."""
    return compare_signals(
        with_signals(load_hourly(spark, data_dir), load_latest_model(spark, data_dir))
    )


def signal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overall and pairwise agreement between the three flags."""
    return count_agreement(signal_review(spark, data_dir))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly impact of lowering the anomaly threshold from 3.0 to 2.1."""
    return sweep_threshold(
        load_hourly(spark, data_dir), load_latest_model(spark, data_dir)
    )


def _load_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    health_states = area_health_state(spark, data_dir)
    return gather_evidence(
        load_hourly(spark, data_dir), load_cells(spark, data_dir), health_states
    )


def grid_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's evidence for the latest hour, flagging any missing evidence."""
    return _load_evidence(spark, data_dir).drop("anomalous_hour_before")


def evidence_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cell's severity. HIGH requires corroborated, reliable evidence; incomplete evidence is unrated."""
    return classify_severity(_load_evidence(spark, data_dir))
