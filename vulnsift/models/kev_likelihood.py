"""Predict how likely each CVE is to be known-exploited (KEV), to prioritise likely ones that are not yet listed."""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, project
from vulnsift.functions.sql import inline_structs, struct
from vulnsift.models import IS_HOLDOUT, report_holdout_metrics
from vulnsift.policy import KNOWN_EXPLOITED_SIGNALS, SIGNALS
from vulnsift.session import checkpoint_and_count

_EPSS = "least(1D, greatest(0D, EPSS))"
_FEATURES = (
    *(signal for signal in SIGNALS if signal not in KNOWN_EXPLOITED_SIGNALS),
    f"rint(sqrt({_EPSS}) * 100) / 100",
    "EPSS IS NULL",
    "coalesce(rint(base_score), 0)",
    "base_score IS NULL",
)
_ROC_STEPS = 10_000


def _build_examples(report: DataFrame) -> DataFrame:
    return project(
        report.filter("CVE_TrueUp_Missing IS NOT NULL"),
        "CVE_ID",
        label="KEV",
        is_holdout=IS_HOLDOUT,
        epss_alone=_EPSS,
        inputs=f"array({', '.join(f'double({feature})' for feature in _FEATURES)})",
    )


def _train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression. Features have low cardinality, so train on distinct combinations weighted by count."""
    combinations = aggregate(
        examples.filter("NOT is_holdout"), "inputs", "label", n_cves="count(*)"
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="n_cves", regParam=0.001, tol=1e-4
    )
    return estimator.fit(combinations.withColumn("features", array_to_vector("inputs")))


def _predict(examples: DataFrame, location: str) -> DataFrame:
    model = LogisticRegressionModel.load(f"{location}/model")
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    return scored.withColumn("probability", vector_to_array("probability")[1])


def _area_under_roc(positives: np.ndarray, negatives: np.ndarray) -> float | None:
    """Compute ROC AUC from per-label counts in ascending score order. Tied pairs count as 0.5."""
    n_pairs = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / n_pairs)
        if n_pairs
        else None
    )


def _evaluate_holdout(scored: DataFrame) -> dict:
    """Compute holdout metrics for the model and an EPSS-only baseline, using a fixed-size histogram for each."""
    score_cols = {"model": "probability", "epss": "epss_alone"}
    bin_exprs = [
        struct(ranking=f"'{name}'", step=f"int({score} * {_ROC_STEPS})")
        for name, score in score_cols.items()
    ]
    holdout = scored.filter("is_holdout").selectExpr(
        "label", "probability", inline_structs(bin_exprs)
    )
    histogram = aggregate(
        holdout,
        "ranking",
        "step",
        ones="sum(label)",
        zeros="sum(1 - label)",
        mass="sum(probability)",
    )
    bins, metrics = sorted(histogram.collect()), {}
    for name in score_cols:
        n_pos, n_neg, prob_sums = (
            np.array([row[2:] for row in bins if row.ranking == name], float)
            .reshape(-1, 3)
            .T
        )
        metrics[f"{name}_area_under_roc"] = _area_under_roc(n_pos, n_neg)
        metrics.update(
            n_cves=int(n_pos.sum() + n_neg.sum()),
            n_listed=int(n_pos.sum()),
            n_expected=float(prob_sums.sum()),
        )
    return metrics


def predict(report: DataFrame, location: str) -> DataFrame:
    """Score the catalogued CVEs in any daily report using the model saved at ``location``."""
    return _predict(_build_examples(report), location).select(
        "CVE_ID", "label", "probability"
    )


def train_and_predict(report: DataFrame, location: str) -> DataFrame:
    """Fit a logistic regression, save it to a new ``location``, and score every catalogued CVE with the saved model.

    If there is no training data, no model is saved and every CVE gets a probability of 0.5.
    """
    examples, counts = checkpoint_and_count(
        _build_examples(report), n_training="NOT is_holdout"
    )
    if counts["n_training"]:
        _train(examples).save(f"{location}/model")
        scored = _predict(examples, location)
    else:
        scored = extend(examples, probability="0.5D")
    report_holdout_metrics(report.sparkSession, location, _evaluate_holdout(scored))
    return scored.select("CVE_ID", "label", "is_holdout", "probability")
