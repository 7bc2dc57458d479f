"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al. 2013) and temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A labelled sparse vector. ``features`` holds unique feature indices and ``label`` is the class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader (FTRL) optimizer.

    ``alpha`` and ``beta`` control the per-coordinate learning rate; ``l1`` and ``l2`` are regularization strengths.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 2

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the regularized cumulative loss; exactly 0 where ``abs(z) <= l1``.

        As in the paper, ``z`` is the linear accumulator and ``n`` is the sum of squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix. Each step updates only the rows for the example's features."""
        linear_terms, squared_gradients = np.zeros(
            (2, num_features, num_classes), np.float32
        )
        for features, values, label in list(examples) * self.epochs:
            z = linear_terms.take(features, axis=0)
            n = squared_gradients.take(features, axis=0)
            weights = self._leader(z, n)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_n = n + gradient**2
            linear_terms[features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
            squared_gradients[features] = new_n
        return self._leader(linear_terms, squared_gradients)


def fit_temperature(weights: np.ndarray, examples: Sequence[Example]) -> float:
    """Return the softmax temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Labels are smoothed with one pseudo-example of unknown class, so a perfectly classified sample yields a
    confidence that reflects the sample size rather than a probability of 1.
    """
    if not examples:
        return 1.0
    logits = np.array(
        [example.values @ weights[example.features] for example in examples], float
    )
    count, num_classes = logits.shape
    targets = (
        count * np.eye(num_classes)[[example.label for example in examples]]
        + 1 / num_classes
    ) / (count + 1)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))
