"""Train a PII candidate classifier and use it to detect and redact PII in documents."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, extend, project
from vulnsift.functions.sql import let, literal, lookup, struct
from vulnsift.llm.calibration import Sigmoid, fit_sigmoid
from vulnsift.llm.columns import unique_column_name
from vulnsift.llm.pii.boosting import Tree, fit_trees, margin_sql
from vulnsift.llm.pii.features import FEATURES, feature_array
from vulnsift.llm.pii.generators import KINDS, find_candidates
from vulnsift.llm.spans import group_overlapping_spans, replace_spans
from vulnsift.session import checkpoint, get_shuffle_partitions


@dataclass(frozen=True)
class Detector:
    """A trained PII model: boosted trees, a sigmoid that calibrates their margin, and a threshold per PII kind."""

    trees: list[Tree]
    curve: Sigmoid
    thresholds: dict[str, float]


def _select_thresholds(
    calibration_df: DataFrame, min_precision: float
) -> dict[str, float]:
    """Return, per kind, the lowest probability threshold (at least 0.5) whose precision exceeds ``min_precision``.

    Kinds with no such threshold are omitted and are detected by their rule only.
    """
    bucketed_df = extend(
        calibration_df.filter("probability >= 0.5"), percent="floor(100 * probability)"
    )
    precision_surplus = f"count_if(is_true) - {literal(min_precision)} * count(*)"
    buckets = {
        (kind, percent): n
        for kind, percent, n in aggregate(
            bucketed_df, "kind", "percent", n=precision_surplus
        ).collect()
    }
    thresholds, percents = {}, range(100, 49, -1)
    for kind in {kind for kind, _ in buckets}:
        running_totals = accumulate(
            buckets.get((kind, percent), 0) for percent in percents
        )
        if valid_percents := [
            percent for percent, total in zip(percents, running_totals) if total > 0
        ]:
            thresholds[kind] = min(valid_percents) / 100
    return thresholds


def fit_detector(
    annotated_df: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = 200_000,
    n_trees: int = 30,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> Detector:
    """Train a detector on rows of ``text`` and ``spans``, an array of every ``(kind, start, end)`` PII span.

    A candidate is positive if it exactly matches an annotated span; null ``spans`` is treated as empty. About 75% of
    the texts train the trees, and the rest calibrate the sigmoid and thresholds. Empty input gives a rule-only model.

    Args:
        min_precision: Precision required of model-detected spans on the calibration set.
        max_candidates: Maximum number of labelled candidates to use. Larger inputs are downsampled by hash.
    """
    texts_df = annotated_df.repartition(
        get_shuffle_partitions(annotated_df.sparkSession), "text"
    )
    candidates_df = project(
        texts_df,
        "spans",
        draw="xxhash64(text)",
        one=f"explode_outer({find_candidates()})",
    )
    labelled_df = project(
        candidates_df.filter("NOT one.by_rule"),
        "one.kind",
        is_true="exists(spans, it -> it.kind = one.kind AND it.start = one.start AND it.end = one.end) IS TRUE",
        features=feature_array(),
        set_aside="pmod(draw, 4) = 0",
        draw="xxhash64(draw, one.start, one.generator)",
    )
    sample_df = checkpoint(labelled_df.orderBy("draw").limit(max_candidates))

    count_exprs = dict(n_true="count_if(is_true)", n_false="count_if(NOT is_true)")
    train_rows = sorted(
        aggregate(
            sample_df.filter("NOT set_aside"), "features", **count_exprs
        ).collect()
    )
    matrix = np.array(
        [[*features, *counts] for features, *counts in train_rows], int
    ).reshape(-1, len(FEATURES) + 2)
    trees = fit_trees(
        matrix[:, :-2], matrix[:, -2], matrix[:, -1], n_trees, depth, learning_rate
    )

    calibration_df = checkpoint(
        project(
            sample_df.filter("set_aside"),
            "kind",
            "is_true",
            margin=margin_sql(trees, "features"),
        )
    )
    sigmoid = fit_sigmoid(calibration_df, "margin", "is_true")
    return Detector(
        trees,
        sigmoid,
        _select_thresholds(
            extend(calibration_df, probability=sigmoid.of("margin")), min_precision
        ),
    )


def _accepted_span_groups(detector: Detector) -> str:
    """Build SQL for the accepted candidates in ``text``, grouped into arrays of overlapping spans."""
    probability = let(
        "features",
        feature_array(),
        detector.curve.of(margin_sql(detector.trees, "features")),
    )
    scored_span = struct(
        **{name: f"one.{name}" for name in ("start", "end", "kind", "by_rule")},
        probability=f"IF(one.by_rule, 1D, {probability})",
    )
    is_accepted = (
        f"one.by_rule OR one.probability >= {lookup('one.kind', detector.thresholds)}"
    )
    accepted_spans = f"filter(transform({find_candidates()}, one -> {scored_span}), one -> {is_accepted})"
    return group_overlapping_spans(f"sort_array({accepted_spans})")


def _with_column_once(docs: DataFrame, name: str, expr: str) -> DataFrame:
    """Add or replace a column via a single-row explode, so Catalyst does not inline the expression at every use."""
    temp_col = unique_column_name(docs, "result")
    return (
        docs.selectExpr("*", f"explode(array({expr})) AS {temp_col}")
        .withColumn(name, F.col(temp_col))
        .drop(temp_col)
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans``, an array of ``(start, end, kind, by_rule, probability)`` ordered by kind and start.

    Rule-confirmed spans are always included, even when different kinds overlap. A model-accepted span is dropped if it
    overlaps a span that is rule-confirmed, more probable, or equally probable but earlier. Null or empty text has no
    spans. No shuffle is required.
    """

    def priority_key(span: str) -> str:
        return struct(
            confirmed=f"{span}.by_rule",
            likelier=f"{span}.probability",
            earlier=f"-{span}.start",
            longer=f"{span}.end",
            kind=f"{span}.kind",
        )

    is_suppressed = f"rival.start < one.end AND one.start < rival.end AND {priority_key('rival')} > {priority_key('one')}"
    selected_spans = f"filter(array_distinct(run), one -> one.by_rule OR NOT exists(run, rival -> {is_suppressed}))"
    by_start = f"flatten(transform({_accepted_span_groups(detector)}, run -> {selected_spans}))"
    by_kind = f"flatten(transform({literal(KINDS)}, wanted -> filter(by_start, one -> one.kind = wanted)))"
    return _with_column_once(docs, "spans", let("by_start", by_start, by_kind))


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace accepted PII spans in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text and text without PII are left unchanged.
    """
    merged_span = struct(
        start="run[0].start", end="array_max(run.end)", kind="run[0].kind"
    )
    merged_spans = f"transform({_accepted_span_groups(detector)}, run -> {merged_span})"
    return _with_column_once(
        docs,
        "text",
        replace_spans("text", merged_spans, "concat('[', upper(span.kind), ']')"),
    )
