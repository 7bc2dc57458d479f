"""Logistic regression on a few unscaled features using Newton's method, with one Spark aggregation per step.

Spark ML's solver scales features by their standard deviation, which a single outlier cell dominates. It
then needs many times more passes over the data, or stops far from the optimum. Newton's method is
scale-invariant, and with seven coefficients a pass returns only 36 sums.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.operators.checks import require

logger = logging.getLogger(__name__)


class _ObjectiveEvaluation(NamedTuple):
    """The loss, gradient and Hessian (``curvature``) at one coefficient vector."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    def newton_step(self) -> np.ndarray:
        scale = np.sqrt(self.curvature.diagonal())
        return (
            np.linalg.lstsq(
                self.curvature / np.outer(scale, scale), self.gradient / scale
            )[0]
            / scale
        )


def _build_objective(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> Callable[[np.ndarray], _ObjectiveEvaluation]:
    inputs = [F.lit(1.0), *map(F.col, feature_cols)]
    dim = len(inputs)
    upper_indices = np.triu_indices(len(inputs))
    penalty = np.diag([0.0] + [1.0] * len(feature_cols))
    weight = F.col("weight")
    margin = F.col("margin")
    exp_term = F.col("tail")
    row_terms = {
        "loss": weight * (F.log1p(exp_term) - F.least(margin, F.lit(0.0))),
        "slope": weight
        * (1 - 2 * F.col("label"))
        * F.when(margin > 0, exp_term).otherwise(1.0)
        / (1 + exp_term),
        "bend": weight * exp_term / ((1 + exp_term) * (1 + exp_term)),
    }
    sums = [
        F.sum("loss"),
        *(F.sum(F.col("slope") * value) for value in inputs),
        *(
            F.sum(F.col("bend") * inputs[i] * inputs[j])
            for i, j in zip(*upper_indices, strict=True)
        ),
    ]
    true_class_log_odds = sum(
        F.col("signed")[index] * value for index, value in enumerate(inputs)
    )

    def evaluate(coefs: np.ndarray) -> _ObjectiveEvaluation:
        # Indexing by label makes Spark treat the coefficients as data, so every pass reuses the same generated code.
        signed_coefs = F.lit([(-coefs).tolist(), coefs.tolist()])[F.col("label")]
        margins = train_df.withColumn("signed", signed_coefs).withColumn(
            "margin", true_class_log_odds
        )
        loss, *totals = (
            margins.withColumn("tail", F.exp(-F.abs(margin)))
            .withColumns(row_terms)
            .agg(*sums)
            .first()
        )
        hessian = np.zeros((dim, dim))
        hessian[upper_indices] = hessian.T[upper_indices] = totals[dim:]
        return _ObjectiveEvaluation(
            loss + coefs @ penalty @ coefs / 2,
            totals[:dim] + penalty @ coefs,
            hessian + penalty,
        )

    return evaluate


def fit_coefficients(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    max_passes: int = 1000,
    tolerance: float = 1e-12,
) -> list[float]:
    """Fit the intercept and feature coefficients on rows with a 0/1 ``label`` and a ``weight``.

    Minimises the summed weighted log loss plus an L2 penalty of half the squared coefficients, excluding the intercept.
    A step that increases the loss is halved. Every pass scans ``train_df``, so materialize it first.
    """
    evaluate = _build_objective(train_df, feature_cols)
    coefs = np.zeros(1 + len(feature_cols))
    current = evaluate(coefs)
    require(
        np.isfinite(current.curvature).all(),
        "the training rows hold features that are NaN, infinite or too large",
    )
    step = current.newton_step()
    for _ in range(max_passes - 1):
        if step @ current.gradient <= tolerance * current.loss:
            return coefs.tolist()
        candidate = evaluate(coefs - step)
        if candidate.loss <= current.loss:
            coefs = coefs - step
            current = candidate
            step = candidate.newton_step()
        else:
            step = step / 2
    logger.warning("the logistic fit was still improving after %d passes", max_passes)
    return coefs.tolist()
