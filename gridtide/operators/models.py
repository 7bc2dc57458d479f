"""Training, scoring and holdout evaluation of the risk models."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.errors import UntrainableError
from gridtide.functions.measures import ratio_or_zero
from gridtide.operators.frames import figures, single_row
from gridtide.operators.logistic import fit_coefficients
from gridtide.schema import FEATURES

DEFAULT_VERSION = "1.0"
PREDICTION_THRESHOLD = 0.5
SUSPICIOUS_ACCURACY = 0.95


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression with an intercept and one coefficient per unscaled feature, scored as a column expression."""

    version: str
    intercept: float
    weights: Mapping[str, float]
    kind = "logistic"

    def log_odds(self) -> Column:
        def weighted_sum(scale: float) -> Column:
            terms = (F.col(name) * (self.weights[name] * scale) for name in FEATURES)
            return sum(terms, F.lit(self.intercept * scale)) / scale

        # Very large terms can overflow to opposite infinities and sum to NaN; fall back to a scaled-down sum.
        return F.nanvl(weighted_sum(1.0), weighted_sum(2.0**-512))

    def with_risk_score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("risk_score", 1 / (1 + F.exp(-self.log_odds())))

    def predicts_high(self) -> Column:
        """Threshold on the log odds, because the score rounds to 0.5 when they are near zero."""
        return self.log_odds() > 0


@dataclass(frozen=True)
class TreeModel:
    """A decision tree whose weights are its impurity-based feature importances."""

    version: str
    tree: DecisionTreeClassificationModel
    kind = "tree"
    intercept = None

    @property
    def weights(self) -> Mapping[str, float]:
        return dict(
            zip(FEATURES, self.tree.featureImportances.toArray().tolist(), strict=True)
        )

    def with_risk_score(self, df: DataFrame) -> DataFrame:
        scored_df = self.tree.transform(_with_feature_vector(df)).withColumn(
            "risk_score", vector_to_array("probability")[1]
        )
        return scored_df.drop("features", "rawPrediction", "probability", "prediction")

    def predicts_high(self) -> Column:
        return F.col("risk_score") > PREDICTION_THRESHOLD


RiskModel = LogisticModel | TreeModel


def _fit_logistic(weighted: DataFrame, version: str) -> LogisticModel:
    intercept, *coefficients = fit_coefficients(weighted, FEATURES)
    return LogisticModel(
        version, intercept, dict(zip(FEATURES, coefficients, strict=True))
    )


def _fit_tree(weighted: DataFrame, version: str) -> TreeModel:
    estimator = DecisionTreeClassifier(
        weightCol="weight", maxDepth=5, minInstancesPerNode=10, maxBins=64, seed=0
    )
    # Setting the number of classes in the label metadata saves Spark ML a pass to infer it.
    train_df = weighted.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    return TreeModel(version, estimator.fit(_with_feature_vector(train_df)))


_FITTERS = {LogisticModel.kind: _fit_logistic, TreeModel.kind: _fit_tree}
MODEL_KINDS = tuple(_FITTERS)


def fit(
    kind: str, train_df: DataFrame, label_col: str, version: str = DEFAULT_VERSION
) -> RiskModel:
    """Fit a logistic regression or decision tree with balanced class weights."""
    if kind not in _FITTERS:
        raise ValueError(f"unknown kind of model: {kind}")
    counts = figures(
        train_df, rows=F.count("*"), positives=F.count_if(F.col(label_col) == 1)
    )
    row_count = counts["rows"]
    positive_count = counts["positives"]
    if positive_count in (0, row_count):
        raise UntrainableError(
            f"{positive_count} of {row_count} training rows are positive; both classes are needed"
        )
    class_size = F.when(F.col(label_col) == 1, positive_count).otherwise(
        row_count - positive_count
    )
    weighted_df = train_df.select(
        *FEATURES,
        F.col(label_col).alias("label"),
        (row_count / 2 / class_size).alias("weight"),
    )
    return _FITTERS[kind](weighted_df, version)


def with_prediction(df: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_score`` and the 0/1 ``predicted`` class."""
    return model.with_risk_score(df).withColumn(
        "predicted", model.predicts_high().cast("int")
    )


def evaluate(
    models: Mapping[str, RiskModel], test_df: DataFrame, label_col: str
) -> DataFrame:
    """Return one row of test metrics per named ``model``, computed in a single pass.

    The base rate is reported alongside accuracy because always predicting 0 is correct for most rows.
    Suspiciously high accuracy sets ``leakage_warning``.
    """
    actual = F.col(label_col) == 1
    confusion_matrices = []
    for index, (name, model) in enumerate(models.items()):
        test_df = with_prediction(test_df, model).withColumnRenamed(
            "predicted", f"predicted_{index}"
        )
        pred = F.col(f"predicted_{index}") == 1
        outcomes = {
            "tp": pred & actual,
            "tn": ~pred & ~actual,
            "fp": pred & ~actual,
            "fn": ~pred & actual,
        }
        confusion_matrices.append(
            F.struct(
                F.lit(name), *(F.count_if(outcome) for outcome in outcomes.values())
            )
        )
    confusion_schema = (
        "array<struct<model: string, tp: bigint, tn: bigint, fp: bigint, fn: bigint>>"
    )
    tp = F.col("tp")
    tn = F.col("tn")
    fp = F.col("fp")
    fn = F.col("fn")
    test_rows = tp + tn + fp + fn
    accuracy = ratio_or_zero(tp + tn, test_rows)
    return (
        test_df.agg(F.array(*confusion_matrices).cast(confusion_schema).alias("models"))
        .select(F.inline("models"))
        .select(
            "model",
            test_rows.alias("test_rows"),
            tp,
            tn,
            fp,
            fn,
            accuracy.alias("accuracy"),
            ratio_or_zero(tp, tp + fp).alias("precision"),
            ratio_or_zero(tp, tp + fn).alias("recall"),
            ratio_or_zero(tp + fn, test_rows).alias("base_rate"),
            (accuracy > SUSPICIOUS_ACCURACY).alias("leakage_warning"),
        )
    )


def get_feature_weights(spark: SparkSession, models: Iterable[RiskModel]) -> DataFrame:
    """Return one row per model and feature with its weight, ranked by absolute value within the model."""
    weight_structs = [
        F.struct(
            *map(F.lit, (model.kind, feature, weight, model.intercept, rank))
        ).cast(
            "struct<model_type: string, feature: string, weight: double, intercept: double, rank: int>"
        )
        for model in models
        for rank, (feature, weight) in enumerate(
            sorted(model.weights.items(), key=lambda w: (-abs(w[1]), w[0])), 1
        )
    ]
    return single_row(spark, weights=F.array(*weight_structs)).select(
        F.inline("weights")
    )
