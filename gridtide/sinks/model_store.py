"""Persistence for risk models.

Each model is stored as a row with the ``risk_models`` schema, so trained and imported models load the same way.
A decision tree has null coefficients and stores its Spark ML files in a hidden folder next to the Parquet data.
"""

import posixpath
from urllib.parse import unquote

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridtide.errors import MissingInputError
from gridtide.functions.times import time_literal, utc_now
from gridtide.operators.frames import single_row
from gridtide.operators.models import LogisticModel, RiskModel, TreeModel
from gridtide.schema import FEATURES
from gridtide.sources.tables import Source, read_table, with_types

_TREE_FOLDER = "_tree"
_COEFFICIENT_COLUMNS = ("intercept", *(f"w_{name}" for name in FEATURES))


def save_model(spark: SparkSession, model: RiskModel, path: str) -> None:
    """Write a model to a new folder."""
    is_tree = isinstance(model, TreeModel)
    coefficients = (
        [None] * len(_COEFFICIENT_COLUMNS)
        if is_tree
        else [model.intercept, *(model.weights[name] for name in FEATURES)]
    )
    single_row(
        spark,
        model_version=F.lit(model.version),
        trained_at=time_literal(utc_now()),
        **{
            name: F.lit(value).cast("double")
            for name, value in zip(_COEFFICIENT_COLUMNS, coefficients, strict=True)
        },
    ).write.parquet(path)
    if is_tree:
        model.tree.save(f"{path}/{_TREE_FOLDER}")


def _read_models(spark: SparkSession, source: Source) -> DataFrame:
    column_types = {
        "model_version": "string",
        "trained_at": "timestamp_ntz",
        **dict.fromkeys(_COEFFICIENT_COLUMNS, "double"),
    }
    return with_types(read_table(spark, source), column_types)


def _models_from_rows(rows: list[Row], models_df: DataFrame) -> list[RiskModel]:
    def deserialize_model(row: Row) -> RiskModel:
        if row.intercept is not None:
            return LogisticModel(
                row.model_version,
                row.intercept,
                {name: row[f"w_{name}"] for name in FEATURES},
            )
        folder = posixpath.dirname(unquote(models_df.inputFiles()[0]))
        return TreeModel(
            row.model_version,
            DecisionTreeClassificationModel.load(f"{folder}/{_TREE_FOLDER}"),
        )

    if not rows:
        raise MissingInputError("there is no saved model")
    return [deserialize_model(row) for row in rows]


def load_model(spark: SparkSession, source: Source) -> RiskModel:
    """Load the latest model by ``trained_at``, since version names are not chronological. Raise if there is none."""
    models_df = _read_models(spark, source)
    return _models_from_rows(
        models_df.orderBy(F.desc("trained_at"), F.desc("model_version")).take(1),
        models_df,
    )[0]


def load_all_models(spark: SparkSession, source: Source) -> list[RiskModel]:
    """Load all saved models. Collecting is safe: the table has one row per version, regardless of activity volume."""
    models_df = _read_models(spark, source)
    return _models_from_rows(models_df.collect(), models_df)
