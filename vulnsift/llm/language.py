"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman).

Tasks count the n-grams of all training texts, and Spark derives the continuation counts of every lower order. A
text is assigned the language with the lowest cross-entropy per character.

For calibration, 10% of the training texts are held out and scored by models trained on the rest. These scores map the
winning margin to a confidence and set the outlier threshold above which a text is rejected as an unknown language.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, extend, project
from vulnsift.functions.sql import literal, lookup, inline_structs, struct
from vulnsift.llm.calibration import Sigmoid, fit_sigmoid
from vulnsift.llm.columns import (
    unique_column_name,
    lend,
    map_texts,
    broadcast_model,
    with_struct_fields,
)
from vulnsift.llm.tasks import ngrams
from vulnsift.llm.tasks.ngrams import MAX_ORDER, KneserNey, LanguageModels, SortedHashes
from vulnsift.session import checkpoint

UNDETERMINED = "und"

_SCAN_SCHEMA = (
    "lang STRING, cross_entropy DOUBLE, lead_bits DOUBLE, n_characters BIGINT"
)
# Below this length, sampling noise affects a text's cross-entropy more than its topic and style do.
_SHORT_TEXT = 256


@dataclass(frozen=True)
class LanguageIdentifier:
    """The result of `fit_languages`. Without holdout texts, ``max_misfit`` is None and outlier rejection is disabled."""

    models: Broadcast
    confidence: Sigmoid
    usual_cross_entropy: dict[str, float]
    max_misfit: float | None


def _scan(models: Broadcast) -> Column:
    return map_texts(lambda texts: models.value.scan(texts), _SCAN_SCHEMA)


def _misfit(scan_col: str, baseline_cross_entropy: dict[str, float]) -> str:
    """Return SQL for the outlier score: cross-entropy above the predicted language's baseline, damped for short texts."""
    baseline = lookup(f"{scan_col}.lang", baseline_cross_entropy)
    return f"round(({scan_col}.cross_entropy - {baseline}) / sqrt(1 + {_SHORT_TEXT} / {scan_col}.n_characters), 3)"


def _discounted_masses(texts: DataFrame, order: int, discount: float) -> DataFrame:
    """Compute the ``frequency`` and discounted probability ``mass`` per language and n-gram, for every order.

    ``mass_of_rest`` excludes the holdout texts. The highest order uses raw counts. Lower orders use continuation
    counts: the number of distinct characters that precede the n-gram.
    """
    schema = "lang STRING, set_aside BOOLEAN, gram STRING, n BIGINT"
    partial_counts = texts.mapInArrow(partial(ngrams.count_grams, order), schema)
    highest_order = checkpoint(
        aggregate(
            partial_counts,
            "lang",
            "gram",
            n="sum(n)",
            n_rest="sum(IF(set_aside, 0, n))",
        )
    )

    suffixes_sql = ", ".join(f"substring(gram, {start})" for start in range(1, order))
    suffixes = project(
        highest_order, "lang", "n", "n_rest", longer=f"explode(array({suffixes_sql}))"
    )
    suffixes = aggregate(
        suffixes, "lang", "longer", frequency="sum(n)", in_rest="max(n_rest) > 0"
    )
    lower_orders = aggregate(
        extend(suffixes, gram="substring(longer, 2)"),
        "lang",
        "gram",
        n="count(*)",
        n_rest="count_if(in_rest)",
        frequency="sum(frequency)",
    )

    def mass_sql(count_col: str) -> str:
        total = f"sum({count_col}) OVER (PARTITION BY lang, context)"
        return f"greatest({count_col} - {literal(discount)}, 0) / greatest({total}, 1)"

    grams = extend(
        extend(highest_order, frequency="n").unionByName(lower_orders),
        context="left(gram, length(gram) - 1)",
    )
    return checkpoint(
        project(
            grams,
            "lang",
            "gram",
            "frequency",
            mass=mass_sql("n"),
            mass_of_rest=mass_sql("n_rest"),
        )
    )


def _prune_rare_ngrams(
    grams: DataFrame, max_grams: int, max_total_grams: int
) -> DataFrame:
    """Drop each language's rarest n-grams, in whole log2 frequency bands, until the size limits are met."""
    banded = extend(grams, band="length(bin(frequency))")
    band_counts = checkpoint(aggregate(banded, "lang", "band", n_grams="count(*)"))
    (n_languages,) = band_counts.selectExpr("greatest(count(DISTINCT lang), 1)").first()
    retained_bands = extend(
        band_counts, n_kept="sum(n_grams) OVER (PARTITION BY lang ORDER BY band DESC)"
    )
    retained_bands = retained_bands.filter(
        f"n_kept <= {min(max_grams, max_total_grams // n_languages)}"
    )
    min_band_by_lang = dict(
        aggregate(retained_bands, "lang", band="min(band)").collect()
    )
    return banded.filter(f"band >= {lookup('lang', min_band_by_lang)}")


def _build_packed_models(grams: DataFrame, order: int) -> DataFrame:
    """Build two model rows per language on the executors: the full model and a trial model without the holdout set."""
    variants = inline_structs(
        [
            struct(is_trial="false", mass="mass"),
            struct(is_trial="true", mass="mass_of_rest"),
        ]
    )
    masses = project(
        grams, "lang", variants, codes=f"encode(lpad(gram, {order}, chr(0)), 'UTF-32')"
    ).filter("mass > 0")
    grouped = masses.groupBy("lang", "is_trial")
    return checkpoint(
        grouped.applyInArrow(
            lambda group: ngrams.pack_model(order, group), ngrams.PACKED_MODEL_SCHEMA
        )
    )


def _collect_models(packed: DataFrame, order: int) -> LanguageModels:
    rows = sorted(packed.collect())
    models = {
        row.lang: KneserNey(*map(SortedHashes.from_bytes, (row.mass, row.backoff)))
        for row in rows
    }
    return LanguageModels(
        models, order, len({code for row in rows for code in row.alphabet}) + 1
    )


def fit_languages(
    docs: DataFrame,
    order: int = 5,
    discount: float = 0.75,
    max_grams: int = 500_000,
    reject_rate: float = 0.01,
    max_total_grams: int = 16_000_000,
) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` of each row. Rows with a null ``text`` or ``lang`` are ignored.

    Args:
        order: The maximum n-gram length.
        discount: The amount subtracted from each count and redistributed to the next lower order.
        max_grams: The maximum n-grams in one language's broadcast model, at about 16 bytes each. All n-grams are
            counted; the mass of pruned ones goes to the lower orders, so the probabilities still sum to one.
        reject_rate: The fraction of texts in known languages that may be rejected.
        max_total_grams: The maximum n-grams across all models, split equally between the languages.
    """
    if not 2 <= order <= MAX_ORDER or not 0 < discount < 1:
        raise ValueError(
            f"order must be from 2 to {MAX_ORDER}, and discount between 0 and 1"
        )
    spark = docs.sparkSession
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    texts = project(
        labelled,
        "lang",
        set_aside="pmod(xxhash64(text), 10) = 0",
        text="make_valid_utf8(text)",
    )

    grams = _prune_rare_ngrams(
        _discounted_masses(texts, order, discount), max_grams, max_total_grams
    )
    packed = _build_packed_models(grams, order)

    with lend(spark, _collect_models(packed.filter("is_trial"), order)) as trial_models:
        holdout_scores = texts.filter("set_aside").select(
            "lang", _scan(trial_models).alias("scan")
        )
        holdout_scores = checkpoint(holdout_scores.filter("scan.lang IS NOT NULL"))
    correct = holdout_scores.filter("scan.lang = lang")
    baselines = dict(
        aggregate(
            correct, "lang", usual="median(round(scan.cross_entropy, 3))"
        ).collect()
    )
    (outlier_threshold,) = correct.selectExpr(
        f"percentile({_misfit('scan', baselines)}, {literal(1.0 - reject_rate)})"
    ).first()

    confidence = fit_sigmoid(
        holdout_scores, "log1p(scan.lead_bits)", "scan.lang = lang"
    )
    return LanguageIdentifier(
        broadcast_model(spark, _collect_models(packed.filter("NOT is_trial"), order)),
        confidence,
        baselines,
        outlier_threshold,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Append the predicted language of each ``text``, without a shuffle.

    Adds ``lang_pred``; ``score``, the probability that it is correct among the trained languages; ``cross_entropy``
    in bits per character; and ``rejected``, which flags texts that are likely in none of those languages.
    Ties are broken alphabetically. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected. The same applies to every text if no language was trained.
    """
    scan_col = unique_column_name(docs, "scan")
    is_outlier = f"{_misfit(scan_col, identifier.usual_cross_entropy)} > {literal(identifier.max_misfit)}"
    result = struct(
        lang_pred=f"coalesce({scan_col}.lang, {literal(UNDETERMINED)})",
        score=f"coalesce({identifier.confidence.of(f'log1p({scan_col}.lead_bits)')}, 0)",
        cross_entropy=f"{scan_col}.cross_entropy",
        rejected=f"{scan_col}.lang IS NULL OR ({is_outlier}) IS TRUE",
    )
    return with_struct_fields(
        docs.withColumn(scan_col, _scan(identifier.models)), F.expr(result)
    ).drop(scan_col)
