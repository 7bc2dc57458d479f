"""Queries that build and validate trailing-window features."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.features import feature_table
from gridtide.operators.quantiles import describe_columns
from gridtide.plans.feature_store import (
    append_features,
    build_features,
    publish_newest_features,
)
from gridtide.plans.quality import check_feature_leakage
from gridtide.queries.inputs import load_hourly_from_raw, load_hourly
from gridtide.schema import FEATURES
from gridtide.sinks.scratch import create_scratch_folder


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the six trailing-window features for each cell and hour."""
    return build_features(
        spark, load_hourly(spark, data_dir), create_scratch_folder(spark, "features")
    ).table


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features only for the new hours in the raw records, using the history for the lookback window."""
    output_dir = create_scratch_folder(spark, "features")
    return append_features(
        spark,
        load_hourly(spark, data_dir),
        load_hourly_from_raw(spark, data_dir),
        output_dir,
    ).table


def latest_grid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the serving table of each cell's latest features, with their quality and age."""
    return publish_newest_features(
        spark, load_hourly(spark, data_dir), create_scratch_folder(spark, "serving")
    ).table


def feature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distribution and data quality statistics for each feature."""
    return describe_columns(
        feature_table(load_hourly(spark, data_dir)), FEATURES, "feature"
    )


def feature_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturb later hours and report feature changes per cell. Fails if the features of an earlier hour change."""
    return check_feature_leakage(
        spark, load_hourly(spark, data_dir), create_scratch_folder(spark, "leakage")
    ).table
