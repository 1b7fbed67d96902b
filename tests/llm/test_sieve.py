"""Tests for the prefilter that lets most documents skip a large benchmark suite's automata. All data is synthetic."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_documents, table, random_words
from tests.support import assert_same_rows
from vulnsift.llm import decontamination
from vulnsift.llm.tasks.sieve import AUTOMATA_PER_SIEVE, WindowPrefilter


def contains_window(text: str | None, item: str, window: int, coverage: float) -> bool:
    item_words = item.split()
    size = min(window, math.ceil(coverage * len(item_words)))
    ngrams = (
        " ".join(item_words[start : start + size])
        for start in range(len(item_words) - size + 1)
    )
    return bool(text and item_words) and any(
        f" {ngram} " in f" {text} " for ngram in ngrams
    )


@pytest.mark.parametrize(
    ("window", "coverage"), [(1, 1.0), (3, 1.0), (10, 1.0), (10, 0.6)]
)
def test_bitmask_selects_exactly_the_automata_with_a_matching_window(window, coverage):
    rng = random.Random(window)

    def random_texts(count: int, word_limit: int) -> list[str]:
        return [
            " ".join(random_words(rng, rng.randrange(word_limit), 6))
            for _ in range(count)
        ]

    suites = [random_texts(i % 4, 13) for i in range(AUTOMATA_PER_SIEVE)]
    texts = [
        None,
        "",
        *random_texts(200, 30),
        *(item for items in suites for item in items),
    ]
    prefilter = WindowPrefilter(
        [pa.array(items, pa.string()) for items in suites], window, coverage
    )
    indexed_items = [(bit, item) for bit, items in enumerate(suites) for item in items]
    expected = [
        sum(
            {
                1 << bit
                for bit, item in indexed_items
                if contains_window(text, item, window, coverage)
            }
        )
        for text in texts
    ]
    assert [mask for (mask,) in prefilter.scan(pa.array(texts))] == expected


def test_items_without_words_never_match():
    assert list(
        WindowPrefilter([pa.array(["?!"])], 10, 1.0).scan(pa.array(["a b", None]))
    ) == [(0,), (0,)]


def test_corpus_is_scanned_per_prefilter_not_per_automaton(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATA_PER_SIEVE", 5)
    rng = random.Random(2)
    suite = [(f"{i:02}", " ".join(random_words(rng, 20))) for i in range(40)]
    items_df = table(spark, suite, "item_id STRING, text STRING")
    rows = [
        (i, f"{text} and {suite[i - 7][1]}") for i, (_, text) in enumerate(suite)
    ] + edge_case_documents()
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    def collect_matches(automata) -> list:
        docs_df = documents(spark, rows).mapInArrow(
            count_rows, "doc_id BIGINT, text STRING"
        )
        matches_df = decontamination.find_contamination(docs_df, automata).drop("text")
        return matches_df.select(F.to_json(F.struct("*"))).collect()

    n_bytes = sum(len(" ".join(item)) for item in suite)
    sharded_automata = decontamination.build_automata(
        items_df, bytes_per_automaton=math.ceil(n_bytes / 10)
    )
    prefiltered_matches = collect_matches(sharded_automata)
    assert len(sharded_automata) == 10 and n_rows_read.value == 3 * len(rows)
    assert_same_rows(
        prefiltered_matches, collect_matches(decontamination.build_automata(items_df))
    )
