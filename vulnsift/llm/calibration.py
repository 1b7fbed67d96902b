"""Calibration of raw scores into probabilities using Platt scaling."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, project
from vulnsift.functions.sql import literal


@dataclass(frozen=True)
class Sigmoid:
    """A logistic function that maps a score to a probability."""

    slope: float
    intercept: float

    def of(self, score: str) -> str:
        """Return a SQL expression for the calibrated probability of ``score``."""
        return f"1 / (1 + exp(-({literal(self.slope)} * ({score}) + {literal(self.intercept)})))"


def fit_sigmoid(df: DataFrame, score: str, label: str) -> Sigmoid:
    """Fit a sigmoid that predicts the boolean expression ``label`` from ``score``, which should be on a log scale.

    Spark aggregates all rows into at most 10,001 score bins, and only the bin counts are collected. Label smoothing
    keeps the coefficients finite when the classes are perfectly separable. Empty input predicts 0.5 for every score.
    """
    binned_df = project(
        df, cell=f"round(greatest(-50D, least(50D, {score})), 2)", outcome=label
    )
    counts = aggregate(
        binned_df, "cell", n_true="count_if(outcome)", n_false="count_if(NOT outcome)"
    ).collect()
    scores, n_true, n_false = np.array(sorted(counts), float).reshape(-1, 3).T
    bin_sizes = n_true + n_false
    targets = n_true * (n_true.sum() + 1) / (n_true.sum() + 2) + n_false / (
        n_false.sum() + 2
    )
    features = np.column_stack([scores, np.ones_like(scores)])

    def log_loss(weights: np.ndarray) -> float:
        return (
            bin_sizes @ np.logaddexp(0, features @ weights)
            - targets @ features @ weights
        )

    weights = np.zeros(2)
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            bin_sizes * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - bin_sizes * probabilities)
        )
        while log_loss(weights + step) > log_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return Sigmoid(*weights.tolist())
