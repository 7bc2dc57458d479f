"""Queries for anomaly scores and their temporal and spatial patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.operators import anomalies, spatial
from gridtide.operators.examples import DEFAULT_LABELLING
from gridtide.operators.frames import latest_time
from gridtide.operators.quantiles import describe_columns
from gridtide.plans.alerting import score_anomalies
from gridtide.queries.inputs import load_cells, load_hourly
from gridtide.sinks.scratch import create_scratch_folder

_SUMMARY_COLUMNS = (
    "grid_id",
    "ts",
    "current_activity",
    "baseline_activity",
    "baseline_confidence",
    "anomaly_score",
    "direction",
)


def _load_scored_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.with_anomaly_scores(load_hourly(spark, data_dir))


def anomaly_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell-hour against the cell's hour-of-day baseline and return the saved scores."""
    return score_anomalies(
        spark, load_hourly(spark, data_dir), create_scratch_folder(spark, "anomalies")
    ).table


def within_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell-hour against the other hours of the same day."""
    return anomalies.anomaly_table(
        load_hourly(spark, data_dir), anomalies.within_day_baseline
    ).select(*_SUMMARY_COLUMNS)


def past_only_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell-hour against earlier data only, to avoid look-ahead bias in backtests."""
    return anomalies.anomaly_table(
        load_hourly(spark, data_dir), anomalies.past_only_baseline
    ).select(*_SUMMARY_COLUMNS)


def anomaly_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distributions of baselines, deviations and scores for threshold tuning."""
    measures = (
        "baseline_activity",
        "absolute_deviation",
        "pct_deviation",
        "anomaly_score",
        "baseline_confidence",
    )
    return describe_columns(
        anomalies.anomaly_table(load_hourly(spark, data_dir)), measures, "measure"
    )


def anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and magnitude of each cell's anomalies before the latest hour."""
    return anomalies.summarize_history(
        _load_scored_hourly(spark, data_dir), latest_time(load_hourly(spark, data_dir))
    )


def sustained_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a cell is anomalous for at least two consecutive hours."""
    return anomalies.find_anomaly_episodes(_load_scored_hourly(spark, data_dir)).filter(
        F.col("hours") >= 2
    )


def recurring_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours of day at which a cell's anomalies recur, to distinguish patterns from first occurrences."""
    return anomalies.find_recurring_anomaly_hours(_load_scored_hourly(spark, data_dir))


def neighbour_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each anomaly by whether it also affects neighbouring cells."""
    return spatial.classify_spillover(
        _load_scored_hourly(spark, data_dir), load_cells(spark, data_dir)
    )


def area_wide_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies adjacent in space or time into incidents, so that each event is investigated once."""
    return spatial.find_incidents(
        _load_scored_hourly(spark, data_dir), load_cells(spark, data_dir)
    )


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the latest hour's high-activity cells into contiguous zones."""
    hourly = load_hourly(spark, data_dir)
    threshold = DEFAULT_LABELLING.threshold_of(hourly)
    return spatial.find_contiguous_zones(
        hourly, load_cells(spark, data_dir), latest_time(hourly), threshold
    )
