"""Tests for language identification, using synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    read_shared_rows,
    table,
    with_clashing_columns,
)
from tests.support import shared_tables_dir
from vulnsift.llm.language import fit_languages, identify_languages
from vulnsift.llm.queries import document_languages

TRAINING_SCHEMA = "lang STRING, text STRING"
SYLLABLES = {
    "aa": "ka lo mi nu ta",
    "bb": "sch ört ung ta ei",
    "cc": "жи ва но 𐐨 ка",
    "unseen": "qu yx zz ph wo",
}


def generate_text(rng: random.Random, lang: str, n_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(1)
    return [
        (lang, generate_text(rng, lang))
        for lang in ("aa", "bb", "cc")
        for _ in range(200)
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    rows = [*training, (None, "no language"), ("aa", None), ("dd", ""), ("dd", "123")]
    return fit_languages(
        with_clashing_columns(table(spark, rows, TRAINING_SCHEMA)), order=3
    )


def reference_cross_entropy(
    training_texts: list[str], text: str, alphabet_size: int
) -> float:
    def extract_trigrams(sample: str) -> list[str]:
        return [f"  {sample} "[start : start + 3] for start in range(len(sample) + 1)]

    counts = {
        3: Counter(
            ngram for sample in training_texts for ngram in extract_trigrams(sample)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / alphabet_size
        context_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(counts[len(ngram)][ngram] - 0.75, 0)
            + 0.75 * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_trigrams(text)])


def test_cross_entropy_matches_reference(spark, training, identifier):
    row = identify_languages(
        documents(spark, [(1, "...KALO, 12 minux ta!")]), identifier
    ).first()
    texts = [text for lang, text in training if lang == "aa"]
    expected = reference_cross_entropy(
        texts, "kalo minux ta", identifier.models.value.alphabet_size
    )
    assert (row.lang_pred, row.cross_entropy) == (
        "aa",
        pytest.approx(expected, abs=1e-4),
    )


@pytest.mark.parametrize("bound", [dict(max_grams=150), dict(max_total_grams=450)])
def test_pruned_model_respects_size_limit_and_stays_normalized(spark, training, bound):
    models = fit_languages(
        table(spark, training, TRAINING_SCHEMA), order=4, **bound
    ).models.value
    assert all(0 < len(model.mass.hashes) <= 150 for model in models.models.values())
    alphabet = {*"".join(text for _, text in training), "?"}
    for context in (" ka", "sch", "zzz"):
        ngrams = np.array(
            [list(map(ord, context + next_char)) for next_char in alphabet], np.uint32
        )
        assert models.probabilities(ngrams).sum(axis=1) == pytest.approx(
            [1, 1, 1], abs=1e-5
        )


def test_rejects_unknown_languages_with_few_false_rejections(spark, identifier):
    rng = random.Random(2)
    texts = [(lang, generate_text(rng, lang)) for lang in SYLLABLES for _ in range(50)]
    rows = identify_languages(
        table(spark, texts, TRAINING_SCHEMA), identifier
    ).collect()
    known_rows = [row for row in rows if row.lang != "unseen"]
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in known_rows)
    assert np.mean([row.rejected for row in known_rows]) < 0.1
    assert all(row.rejected for row in rows if row.lang == "unseen")


def test_handles_edge_case_documents(spark, identifier):
    rng = random.Random(3)
    mixed_text = (
        f"{generate_text(rng, 'aa', 150_000)} {generate_text(rng, 'bb', 300_000)}"
    )
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_documents(), (1, mixed_text), (2, "12 \u0301")])
    )
    rows = identify_languages(docs_df, identifier).collect()
    for row in rows:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1
        assert row.lang_pred == "bb" or row.doc_id != 1
    assert_columns_preserved(rows, replaced=("SCORE",))
    assert identify_languages(documents(spark, []), identifier).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([("zz", "same"), ("yy", "same")], "yy")]
)
def test_handles_empty_training_set_and_tied_scores(spark, rows, expected):
    predictions_df = identify_languages(
        documents(spark, [(1, "same")]),
        fit_languages(table(spark, rows, TRAINING_SCHEMA)),
    )
    assert predictions_df.first().lang_pred == expected


def test_accuracy_on_held_out_documents(spark):
    lang_by_doc_id = dict(read_shared_rows("documents", "doc_id", "lang"))
    rows = document_languages(spark, shared_tables_dir("sf0.01")).collect()
    assert len(rows) == len(lang_by_doc_id)
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_doc_id[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
