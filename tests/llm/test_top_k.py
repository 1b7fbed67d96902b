import math
import random

import pytest

from tests.llm import brute_force
from tests.llm.support import read_shared_rows, table, with_clashing_columns
from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm import top_k as search
from vulnsift.llm.queries import nearest_vectors


def collect_top_k(spark, rows: list[tuple], k: int, **options) -> list:
    vectors_df = search.quantize(
        with_clashing_columns(
            table(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
        )
    )
    return search.top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **options
    ).collect()


def expected_top_k(rows: list[tuple], k: int) -> list[tuple]:
    return brute_force.find_nearest_neighbors(rows, lambda vec_id: vec_id % 10 == 0, k)


def test_handles_edge_case_vectors_across_multiple_blocks(spark):
    rng = random.Random(1)
    rows = [
        (n, [rng.uniform(-1, 1) for _ in range(rng.randint(3, 6))])
        for n in range(-50, 150)
    ]
    rows += [
        (200, None),
        (210, [1.0, None]),
        (220, [math.nan]),
        (230, [math.inf]),
        (None, [9.0]),
        (240, []),
    ]
    rows += [rows[0], rows[1], (2**63 - 1, [5.0]), (-(2**63), [5.0])]
    assert_same_rows(
        collect_top_k(spark, rows, 4, block_bytes=30_000), expected_top_k(rows, 4)
    )


def test_prunes_tied_candidates_before_ranking(spark, monkeypatch):
    rows = [(n, [0.5, 0.25] if n % 3 else [n / 4096, 0.1]) for n in range(900)]
    candidate_counts = []
    original_top_per_key = search.top_per_key
    monkeypatch.setattr(
        search,
        "top_per_key",
        lambda df, *args: candidate_counts.append(df.count())
        or original_top_per_key(df, *args),
    )
    assert_same_rows(collect_top_k(spark, rows, 5), expected_top_k(rows, 5))
    assert sum(candidate_counts) <= 2 * 5 * 90


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [1_000_000 + n / 1024, 1_000_000 - n / 1024]) for n in range(40)]
    assert_same_rows(
        collect_top_k(spark, [*rows, (50, [1e300]), (60, [2e6, 2e6])], 3),
        expected_top_k(rows, 3),
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [0.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert_same_rows(collect_top_k(spark, rows, 10), expected_top_k(rows, 10))


def test_query_matches_brute_force(spark):
    expected = brute_force.find_nearest_neighbors(
        read_shared_rows("embeddings", "vec_id", "embedding"),
        lambda vec_id: vec_id % 100 == 0,
        10,
    )
    assert_same_rows(
        nearest_vectors(spark, shared_tables_dir("sf0.01")).collect(), expected
    )
