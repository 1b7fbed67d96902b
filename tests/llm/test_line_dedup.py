import random

import numpy as np

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    read_shared_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm.line_dedup import LineIndex, dedupe_lines
from vulnsift.llm.queries import deduplicated_lines
from vulnsift.llm.tasks.cuckoo import CuckooFilter

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")


def corpus(n_docs: int = 300) -> list[tuple]:
    rng = random.Random(1)
    lines = [f"Made-up line number {n}" for n in range(900)] + [
        "All rights reserved."
    ] * 400
    lines += [
        "  ALL RIGHTS reserved.\r",
        "",
        "123456789",
        "1234567890",
        "é" * 9,
        "é" * 10,
        "É" * 10,
    ] * 10
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        for doc_id in range(n_docs)
    ]


def assert_index_matches_docs(spark, index: LineIndex, docs: list[tuple]) -> None:
    deduped_df = index.remove_repeats(documents(spark, docs))
    assert_same_rows(
        deduped_df.select(*RESULT_COLUMNS).collect(),
        brute_force.deduplicate_lines(docs),
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.content, np.uint16))
        for row in index.filters.collect()
    )
    assert (
        n_fingerprints == index.n_repeated == index.counts.filter("n_docs > 1").count()
    )


def test_cuckoo_filter_removes_only_deleted_keys():
    initial_keys, added_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 29_000)
    )
    cuckoo = CuckooFilter.of(initial_keys)
    assert (
        cuckoo.insert(added_keys)
        and cuckoo.contains(initial_keys).all()
        and cuckoo.contains(added_keys).all()
    )
    assert cuckoo.contains(absent_keys).mean() < 0.001
    cuckoo.delete(initial_keys)
    cuckoo = CuckooFilter(bytes(cuckoo))
    assert (
        cuckoo.contains(added_keys).all()
        and cuckoo.contains(initial_keys).mean() < 0.001
    )
    assert not cuckoo.insert(np.concatenate([initial_keys, absent_keys]))


def test_edge_case_documents_match_brute_force(spark):
    docs = (
        corpus()
        + edge_case_documents()
        + [(None, "All rights reserved."), (5, "All rights reserved.\n" * 100_000)]
    )
    rows = dedupe_lines(with_clashing_columns(documents(spark, docs))).collect()
    assert_same_rows(
        ([row[name] for name in RESULT_COLUMNS] for row in rows),
        brute_force.deduplicate_lines(docs),
    )
    assert_columns_preserved(rows)
    assert dedupe_lines(documents(spark, [])).collect() == []


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    """The second batch overflows the filters built for the first, and the third requires more shards."""
    docs = corpus()
    first_index = LineIndex.empty(spark, keys_per_shard=25).insert(
        documents(spark, docs[280:])
    )
    second_index = first_index.insert(documents(spark, docs[150:290]))
    assert_index_matches_docs(spark, second_index, docs[150:])
    third_index = second_index.insert(documents(spark, docs[:150])).save(
        str(tmp_path / "index")
    )
    assert third_index.n_shards > second_index.n_shards == first_index.n_shards
    assert_index_matches_docs(spark, third_index, docs)

    reduced_index = third_index.delete(
        documents(spark, [*docs[:100], docs[0], (None, ""), (999, "unknown")])
    )
    assert_index_matches_docs(spark, reduced_index, docs[100:])
    empty_index = reduced_index.delete(documents(spark, docs))
    assert (
        empty_index.n_repeated,
        empty_index.counts.count(),
        empty_index.references.count(),
    ) == (0, 0, 0)


def test_query_matches_brute_force(spark):
    rows = brute_force.deduplicate_lines(
        read_shared_rows("documents", "doc_id", "text")
    )
    expected = [(*row[:3], brute_force.sha256(row[3])) for row in rows]
    assert_same_rows(
        deduplicated_lines(spark, shared_tables_dir("sf0.01")).collect(), expected
    )
