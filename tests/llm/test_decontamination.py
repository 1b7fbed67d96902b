import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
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
from vulnsift.llm.decontamination import (
    build_automata,
    find_contamination,
    remove_contamination,
)
from vulnsift.llm.queries import benchmark_overlap
from vulnsift.llm.tasks.automaton import SuffixAutomaton

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
# Synthetic, like all benchmark items and documents in this module.
QUESTION = "Which of the twelve moons of the planet Zörg rises first in the winter?"

sequences = st.lists(st.integers(0, 2), max_size=12)


@given(st.lists(sequences, max_size=4), sequences)
def test_automaton_tracks_longest_match(items, text):
    ngrams = {
        tuple(item[start:end])
        for item in items
        for end in range(len(item) + 1)
        for start in range(end)
    } | {()}
    expected = [
        max(n for n in range(end + 1) if tuple(text[end - n : end]) in ngrams)
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton(items)
    assert [match_length for _, match_length in automaton.matches(text)] == expected
    assert len(automaton.link) <= 1 + 2 * sum(map(len, items))


def collect_contamination(docs_df, automata) -> list[tuple]:
    rows = find_contamination(docs_df, automata).collect()
    return [(row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in rows]


@pytest.mark.parametrize(
    "window, coverage, bytes_per_automaton", [(10, 1.0, 1 << 20), (6, 0.7, 500)]
)
def test_contamination_matches_brute_force(
    spark, window, coverage, bytes_per_automaton
):
    rng = random.Random(1)
    items = [
        (n % 25, " ".join(random_words(rng, rng.randint(5, 20), 3))) for n in range(30)
    ]
    items += [
        (None, "word for word"),
        (100, None),
        (101, "?"),
        (102, "ÉCOLE"),
        (103, "😀"),
        items[0],
    ]
    docs = [
        (n, ", ".join(random_words(rng, rng.randint(0, 200), 3)).upper())
        for n in range(150)
    ] + edge_case_documents()
    automata = build_automata(
        table(spark, items, ITEMS_SCHEMA), window, coverage, bytes_per_automaton
    )
    assert (len(automata) > 1) == (bytes_per_automaton == 500)
    assert_same_rows(
        collect_contamination(documents(spark, docs), automata),
        brute_force.compute_overlap(docs, items, window, coverage),
    )


@pytest.mark.parametrize("bytes_per_automaton", [1 << 20, 20])
def test_removes_matched_spans_and_drops_mostly_contaminated_documents(
    spark, bytes_per_automaton
):
    filler = "é😀 " + " ".join(random_words(random.Random(2), 30))
    prefix, suffix = QUESTION[:25], QUESTION[25:]
    docs = [
        (1, f"{filler} {QUESTION.upper().replace('Ö', 'ö')} {filler}"),
        (2, f"Quiz: {QUESTION}"),
        (3, f"{filler} {prefix} {QUESTION} {suffix}"),
        (4, f"{filler} {prefix}"),
        (5, None),
    ]
    automata = build_automata(
        table(spark, [(7, QUESTION)], ITEMS_SCHEMA),
        bytes_per_automaton=bytes_per_automaton,
    )
    rows = remove_contamination(
        with_clashing_columns(documents(spark, docs)), automata
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        1: f"{filler} ? {filler}",
        4: docs[3][1],
        5: None,
    }
    assert_columns_preserved(rows)
    assert (
        find_contamination(documents(spark, docs[1:2]), automata).first().longest_match
        == 14
    )


def test_handles_empty_benchmark_or_documents(spark):
    automata = build_automata(table(spark, [], ITEMS_SCHEMA))
    assert collect_contamination(documents(spark, [(1, QUESTION)]), automata) == [
        (1, 14, 0, ())
    ]
    assert collect_contamination(documents(spark, []), automata) == []


def test_query_matches_brute_force(spark):
    rows = brute_force.compute_overlap(
        read_shared_rows("documents", "doc_id", "text"),
        read_shared_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (*row[:3], len(row[3]), brute_force.sha256(",".join(row[3])), row[2] > 0)
        for row in rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        benchmark_overlap(spark, shared_tables_dir("sf0.01")).collect(), expected
    )
