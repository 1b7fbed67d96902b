"""Score toxicity by finding the maximal scoring segments of each text.

1. Words and stems are weighted by their toxic-versus-clean log-odds under an informative Dirichlet prior (Monroe et
   al., "Fightin' Words"). Terms that are not significant get a small negative weight.
2. A linear scan finds every maximal segment of a text's word scores, so a toxic passage is not diluted in long texts.
3. High segment scores in clean text follow an extreme value distribution (Karlin and Altschul): in ``n`` words,
   ``rate * n * exp(-decay * excess)`` segments are expected to score at least as high. This gives per-segment p-values.
4. The p-values are combined with Fisher's method, and a sigmoid calibrates the result to a probability.

The distribution and the sigmoid are fitted on leave-one-out scores of the training documents.
"""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, project
from vulnsift.functions.sql import let, literal, struct
from vulnsift.llm.calibration import Sigmoid, fit_sigmoid
from vulnsift.llm.columns import (
    join_findings,
    unique_column_name,
    materialize_for_join,
    keyed_texts,
    map_texts,
    broadcast_model,
    with_struct_fields,
)
from vulnsift.llm.tasks.segments import STEM_LENGTHS, STEM_MARKER, Lexicon, count_words
from vulnsift.session import checkpoint

_SCAN_SCHEMA = (
    "n_words BIGINT, segments ARRAY<STRUCT<start INT, end INT, log_odds DOUBLE>>"
)
# Lexicon variants: the number of (toxic, clean) documents to subtract from each term's counts.
_LEAVE_ONE_OUT_VARIANTS = {"none": (0, 0), "one_toxic": (1, 0), "one_clean": (0, 1)}


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    Attributes:
        max_documents: Maximum number of labelled documents to train on. Larger inputs are sampled by hash.
        max_terms: Maximum size of the broadcast lexicon. Above it, terms in the fewest toxic documents become neutral.
        prior_documents: Weight of the Dirichlet prior, which is centred on the fraction of toxic documents.
        min_log_odds: Minimum log-odds for a term to be significant.
        min_z: Minimum z-score of the log-odds for a term to be significant.
        word_cost: Penalty to a segment's score for each non-significant word. Higher values give tighter passages.
    """

    max_documents: int = 500_000
    max_terms: int = 100_000
    prior_documents: float = 1.0
    min_log_odds: float = 3.0
    min_z: float = 2.5
    word_cost: float = 0.02


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model for clean text: the per-word rate of segments scoring at least ``floor``, and the tail decay rate."""

    floor: float
    rate: float
    decay: float

    def passages(self, scan_col: str) -> str:
        """Build SQL that adds a p-value to each scanned segment, relative to clean text of the same length."""
        floor, rate, decay = map(literal, (self.floor, self.rate, self.decay))
        expected = (
            f"{rate} * {scan_col}.n_words * exp(-{decay} * (one.log_odds - {floor}))"
        )
        passage = struct(
            start="one.start",
            end="one.end",
            log_odds="one.log_odds",
            p_value=f"-expm1(-{expected})",
        )
        return f"transform({scan_col}.segments, one -> {passage})"


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by `fit_toxicity`. ``curve`` is None unless it was trained on both toxic and clean documents."""

    lexicon: Broadcast
    law: ExtremeValueDistribution
    curve: Sigmoid | None


def _evidence_expr(passages: str) -> str:
    return f"log1p(aggregate({passages}, 0D, (total, one) -> total - ln(greatest(one.p_value, 1e-300))))"


def _scan(lexicon: Broadcast, variant: str = "0") -> Column:
    return map_texts(
        lambda *arrays: lexicon.value.scan(*arrays), _SCAN_SCHEMA, F.expr(variant)
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return one row key and label per distinct labelled text, so duplicates do not inflate the counts."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sample = (
        aggregate(valid_labels, "doc_id", is_toxic="max(toxic) = 1")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled = (
        keyed_texts(docs).drop("text").join(materialize_for_join(sample), "doc_id")
    )
    return materialize_for_join(
        aggregate(
            labelled,
            "text_hash",
            doc_id="min(doc_id)",
            is_toxic="avg(int(is_toxic)) >= 0.5",
        )
    )


def _fit_lexicon(
    texts: DataFrame, toxic_fraction: float, config: TrainingConfig
) -> Lexicon:
    def sum_counts(df: DataFrame, key: str) -> DataFrame:
        return aggregate(df, key, n_toxic="sum(n_toxic)", n_clean="sum(n_clean)")

    def log_odds_expr(excluded_toxic: int, excluded_clean: int) -> str:
        toxic = f"(greatest(n_toxic - {excluded_toxic}, 0) + {literal(config.prior_documents * toxic_fraction)})"
        clean = f"(greatest(n_clean - {excluded_clean}, 0) + {literal(config.prior_documents * (1 - toxic_fraction))})"
        delta = (
            f"ln({toxic} / {clean} * {literal((1 - toxic_fraction) / toxic_fraction)})"
        )
        threshold = f"greatest({config.min_log_odds}, {config.min_z} * sqrt(1 / {toxic} + 1 / {clean}))"
        return f"IF({delta} >= {threshold}, {delta}, 0)"

    word_counts = sum_counts(
        texts.mapInArrow(count_words, "word STRING, n_toxic BIGINT, n_clean BIGINT"),
        "word",
    )
    stems = (
        f"IF(length(word) >= {n}, concat(left(word, {n}), {literal(STEM_MARKER)}), NULL)"
        for n in STEM_LENGTHS
    )
    terms = project(
        word_counts,
        "n_toxic",
        "n_clean",
        term=f"explode(array(word, {', '.join(stems)}))",
    )
    variants = {
        name: log_odds_expr(*excluded)
        for name, excluded in _LEAVE_ONE_OUT_VARIANTS.items()
    }
    scored_terms = project(
        sum_counts(terms.filter("term IS NOT NULL"), "term"),
        "term",
        "n_toxic",
        **variants,
    )
    scored_terms = scored_terms.filter(f"greatest({', '.join(variants)}) > 0").orderBy(
        F.desc("n_toxic"), "term"
    )
    table = scored_terms.limit(config.max_terms).toArrow()
    scores = np.column_stack([table[name] for name in variants])
    return Lexicon(table["term"].combine_chunks(), scores, config.word_cost)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a ``(doc_id, toxic)`` label.

    Labels other than 0 and 1, or with no matching document, are ignored. A document with conflicting labels is treated
    as toxic. Identical texts are deduplicated and labelled by majority vote, with ties resolved as toxic.
    """
    examples = _select_training_examples(docs, labels, config.max_documents)
    n_toxic, n_clean = examples.selectExpr(
        "count_if(is_toxic)", "count_if(NOT is_toxic)"
    ).first()
    texts = join_findings(docs.select("doc_id", "text"), examples, "example", "inner")
    texts = project(texts, text="make_valid_utf8(text)", is_toxic="example.is_toxic")
    lexicon = broadcast_model(
        docs.sparkSession,
        _fit_lexicon(texts, (n_toxic + 1) / (n_toxic + n_clean + 2), config),
    )

    scans = checkpoint(
        texts.select("is_toxic", _scan(lexicon, "IF(is_toxic, 1, 2)").alias("scan"))
    )
    excess = f"aggregate(scan.segments, 0D, (total, one) -> total + one.log_odds - {config.min_log_odds})"
    # Add-one smoothing keeps the estimates finite and shrinks the decay towards 1, its value for true log-odds.
    sums = (
        f"1 + coalesce(sum({expr}), 0)"
        for expr in ("scan.n_words", "size(scan.segments)", excess)
    )
    n_words, n_segments, total_excess = (
        scans.filter("NOT is_toxic").selectExpr(*sums).first()
    )
    null_dist = ExtremeValueDistribution(
        config.min_log_odds, rate=n_segments / n_words, decay=n_segments / total_excess
    )

    sigmoid = (
        fit_sigmoid(scans, _evidence_expr(null_dist.passages("scan")), "is_toxic")
        if n_toxic and n_clean
        else None
    )
    return ToxicityModel(lexicon, null_dist, sigmoid)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add each text's toxicity probability (``score``) and significant ``passages``, without a shuffle.

    A passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and a ``p_value``. Null or empty texts have
    no passages and score the same as texts with no significant terms. If ``model.curve`` is None, all scores are 0.
    """
    scan_col = unique_column_name(docs, "scan")
    result = struct(
        score=model.curve.of(_evidence_expr("passages")) if model.curve else "0D",
        passages=f"filter(passages, one -> one.p_value <= {literal(significance)})",
    )
    scanned = docs.withColumn(scan_col, _scan(model.lexicon))
    return with_struct_fields(
        scanned, F.expr(let("passages", model.law.passages(scan_col), result))
    ).drop(scan_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score below the threshold, preserving the input columns."""
    scored = score_toxicity(project(docs, "text", document="struct(*)"), model)
    return scored.filter(f"score < {literal(threshold)}").select("document.*")
