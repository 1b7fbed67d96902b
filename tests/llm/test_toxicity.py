"""Tests for toxicity scoring and filtering. The insults are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    read_shared_rows,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm.queries import toxicity_scores
from vulnsift.llm.tasks.segments import find_maximal_segments
from vulnsift.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["grumblick", "grumblot", "ölzork"]


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse on the scores to its left and right."""
    candidates = [
        (sum(scores[start:end]), start - end, start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = reference_segments(scores[:start], offset)
    right = reference_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, np.int64)) == reference_segments(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = edge_case_documents()
    for doc_id in range(400):
        words = random_words(rng, 60, 300) + (
            rng.choices(INSULTS, k=2) if doc_id % 8 == 0 else []
        )
        docs.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
        (2, 7),
        (9001, 0),
        (9002, 0),
        (9006, 0),
        labels[8],
    ]
    return fit_toxicity(
        *map(
            with_clashing_columns,
            (documents(spark, docs), table(spark, labels, LABELS_SCHEMA)),
        )
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(random_words(random.Random(2), 30_000, 300))
    passages = [
        "Grumblick w1 ÖLZORK, grumblot ölzork",
        "grumblest grumblick ölzork grumblot",
    ]
    text = f"😀 {filler} {passages[0]} {filler} {passages[1]}"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.9


def test_clean_edge_case_documents_score_low_and_are_retained(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_documents(), (1, "you grumblot ölzork")])
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert all(
        (0 <= row.score < 0.1 and not row.passages) == (row.doc_id != 1)
        for row in scored_rows
    )
    assert_columns_preserved(scored_rows, replaced=("SCORE", "passages"))
    non_toxic_rows = drop_toxic(docs_df, model).collect()
    assert_same_rows((row[:2] for row in non_toxic_rows), edge_case_documents())
    assert_columns_preserved(non_toxic_rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_score_is_zero_without_both_label_classes(spark, labels):
    docs_df = documents(spark, [(1, "grumblot")])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        )
        .first()
        .score
        == 0
    )


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark):
    rows = toxicity_scores(spark, shared_tables_dir("sf0.1")).collect()
    assert len(rows) == len(read_shared_rows("documents", "doc_id", scale="sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    labels = dict(read_shared_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9 and np.mean(clean_preds) <= 0.01
