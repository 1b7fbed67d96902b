import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    read_shared_rows,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm import columns, near_duplicates
from vulnsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from vulnsift.llm.queries import near_duplicate_components
from vulnsift.llm.tasks.minhash import numbered_shingle_sets, compute_signature


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_positions = rng.sample(range(len(words)), n_edits)
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def corpus() -> list[tuple]:
    """Build a near-duplicate test corpus.

    It contains a large cluster near the similarity threshold, a long transitive chain, exact duplicates, documents
    sharing a passage, and pairs at and just below 75% Jaccard similarity.
    """
    rng = random.Random(1)
    original = random_words(rng, 120)
    passage = random_words(rng, 60)
    chain = [random_words(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(150)
    ] + chain
    texts += [passage + random_words(rng, rng.randint(5, 40)) for _ in range(40)]
    texts += [["Two", "words"], ["two\t", "WORDS"]] * 50
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    texts += [at_threshold, at_threshold[:79], below_threshold, below_threshold[:78]]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(text)) for doc_id, text in enumerate(texts)
    ] + edge_case_documents()


@pytest.mark.parametrize("block_documents", [400, 4])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_documents):
    groups_df = near_duplicate_groups(
        documents(spark, corpus()), SimilarityConfig(block_documents=block_documents)
    )
    assert_same_rows(
        groups_df.drop("text_hash").collect(),
        brute_force.find_near_duplicate_groups(corpus()),
    )


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    template = random_words(rng, 100)
    texts = [template + random_words(rng, 50) for _ in range(1200)]
    docs = list(
        enumerate(
            map(
                " ".join,
                texts + [replace_random_words(rng, text, 2) for text in texts[:30]],
            )
        )
    )
    row_counts = []
    original_in_tiles = near_duplicates._in_tiles

    def spy_in_tiles(df, *args):
        row_counts.append(df.count())
        return original_in_tiles(df, *args)

    monkeypatch.setattr(near_duplicates, "_in_tiles", spy_in_tiles)
    groups_df = near_duplicate_groups(
        documents(spark, docs), SimilarityConfig(block_documents=10, direct_blocks=2)
    )
    assert_same_rows(
        groups_df.drop("text_hash").collect(),
        brute_force.find_near_duplicate_groups(docs),
    )
    n_first_tile_rows, _, n_remaining_tile_rows, _ = row_counts
    assert n_remaining_tile_rows < n_first_tile_rows


def test_keeps_one_document_per_group_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(columns, "BROADCAST_BYTES", 0)
    rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, corpus()))
    ).collect()
    expected = {
        doc
        for doc, group in zip(
            corpus(), brute_force.find_near_duplicate_groups(corpus())
        )
        if group[-1]
    }
    assert_same_rows((row[:2] for row in rows), expected)
    assert_columns_preserved(rows)


def test_sequential_verifier_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(0)
    verifier = SimilarityConfig().verifier()

    def passes_verification(n_shared: int) -> bool:
        union = rng.integers(2**64, size=200, dtype=np.uint64)
        signatures = [
            np.frombuffer(compute_signature(hashes), np.uint8)
            for hashes in (union, union[:n_shared])
        ]
        return len(verifier.credible_pairs(np.array(signatures), np.arange(2))[0]) == 1

    assert all(passes_verification(150) for _ in range(2000))
    assert not any(passes_verification(80) for _ in range(200))


@given(
    st.lists(
        st.lists(st.sampled_from("abé"), min_size=1, max_size=9), min_size=1, max_size=4
    ),
    st.integers(1, 5),
)
def test_shingle_id_overlap_matches_word_shingle_overlap(texts, shingle_size):
    shingle_sets = [
        {
            tuple(text[n : n + shingle_size])
            for n in range(max(1, len(text) - shingle_size + 1))
        }
        for text in texts
    ]
    shingle_ids, _ = numbered_shingle_sets(pa.array(map(" ".join, texts)), shingle_size)
    overlaps = [
        len(np.intersect1d(left, right, assume_unique=True))
        for left in shingle_ids
        for right in shingle_ids
    ]
    assert overlaps == [
        len(left & right) for left in shingle_sets for right in shingle_sets
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")], [(1, "alone")]])
def test_handles_input_without_near_duplicates(spark, docs):
    groups_df = near_duplicate_groups(documents(spark, docs))
    assert_same_rows(
        groups_df.drop("text_hash").collect(),
        brute_force.find_near_duplicate_groups(docs),
    )


def test_query_matches_brute_force(spark):
    expected = brute_force.find_near_duplicate_groups(
        read_shared_rows("documents", "doc_id", "text")
    )
    assert_same_rows(
        near_duplicate_components(spark, shared_tables_dir("sf0.01")).collect(),
        expected,
    )
