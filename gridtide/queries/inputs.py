"""Table loaders and preprocessing steps shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.measures import total_columns
from gridtide.operators.cleaning import clean_records
from gridtide.operators.models import RiskModel
from gridtide.operators.rollups import hourly_summary
from gridtide.sinks.model_store import load_model
from gridtide.sources.tables import load_table


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_activity")


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(load_raw(spark, data_dir))


def load_hourly_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records and aggregate them to hourly rows, which overlap and extend the history."""
    return hourly_summary(load_clean(spark, data_dir))


def load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly history and add the total columns."""
    return load_table(spark, data_dir, "hourly_history").withColumns(total_columns())


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "grid_cells")


def load_latest_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return load_model(spark, load_table(spark, data_dir, "risk_models"))
