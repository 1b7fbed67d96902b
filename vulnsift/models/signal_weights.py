"""Estimate how strongly each signal predicts known exploitation, as a check on weighting all signals equally."""

import numpy as np
from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, single_row_df, project
from vulnsift.functions.sql import to_flag, literal, inline_structs, struct
from vulnsift.policy import SIGNALS

FEATURE_COLUMNS = tuple(
    signal.lower()
    for signal in SIGNALS
    if signal not in ("KEV", "Ransomware_Affiliation")
)


def _minimise_log_loss(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Run Newton's method with backtracking line search. The loss is strictly convex, so the minimum is unique."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, margins) - labels * margins)
            + ridge @ weights**2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + 2 * ridge * weights
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.diag(2 * ridge)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) >= loss(weights):
            if np.abs(step).max() < 1e-12:
                return weights
            step /= 2
        weights = weights - step


def fit_signal_weights(df: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression of the KEV flag on the other signals. Return one row per ``term`` with its ``weight``.

    The fit minimises the mean log loss plus ``penalty`` times the squared weights, excluding the intercept. The counts
    of the 512 combinations of nine flags are sufficient statistics, so one aggregation is enough and the solver never
    rescans the data. If only one label is present, the weights are null.
    """
    flags = project(
        df,
        **{name: to_flag(name) for name in FEATURE_COLUMNS},
        intercept="1",
        label=to_flag("KEV"),
    )
    terms = (*FEATURE_COLUMNS, "intercept")
    combinations = np.array(
        sorted(aggregate(flags, *flags.columns, n_cves="count(*)").collect()), np.int64
    )
    features, labels, counts = np.split(
        combinations.reshape(-1, len(terms) + 2), [-2, -1], axis=1
    )
    labels, counts = labels.ravel(), counts.ravel()

    weights = [None] * len(terms)
    if len(set(labels)) == 2:
        ridge = np.array([penalty] * len(FEATURE_COLUMNS) + [0])
        weights = _minimise_log_loss(
            features, labels, counts / counts.sum(), ridge
        ).tolist()
    results = (
        struct(
            term=literal(term),
            n_on=f"{n_flagged}L",
            weight=f"double({literal(weight)})",
        )
        for term, n_flagged, weight in zip(terms, counts @ features, weights)
    )
    return single_row_df(df.sparkSession).selectExpr(inline_structs(results))
