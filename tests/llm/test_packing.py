import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    read_shared_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm.packing import build_sequences, split_into_pieces, assign_to_sequences
from vulnsift.llm.packing_plan import (
    fit_repeats,
    find_exact_fit_patterns,
    plan_sequences,
)
from vulnsift.llm.queries import TOKENIZER, packed_documents, packed_pieces
from vulnsift.llm.tasks.tokens import Encoder


def tokenizer_file(name: str = TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def tokenizer_and_encoder(name: str = TOKENIZER) -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer, Encoder(tokenizer.to_str())


def reference_token_ids(text: str | None, name: str = TOKENIZER) -> bytes:
    return np.array(
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids,
        "<u4",
    ).tobytes()


def expected_pieces(docs: list[tuple]) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        token_bytes = reference_token_ids(text) + b"\2\0\0\0"
        start = 0
        piece_idx = 0
        while token_bytes:
            length = len(token_bytes) // 4 % 1024 or 1024
            rows.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    length,
                    zlib.crc32(token_bytes[: 4 * length]),
                )
            )
            token_bytes = token_bytes[4 * length :]
            start = start + length
            piece_idx = piece_idx + 1
    return rows


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text(" \n\r\t'sltAé1.\x1c\x85\u00a0\u2003\u3000’あ😀", max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_fragment_encoding_matches_reference_tokenizer(texts):
    assert tokenizer_and_encoder()[1].encode(pa.array(texts)) == [
        reference_token_ids(text) for text in texts
    ]


def test_other_tokenizer_types_encode_full_text():
    texts = ["It's  a TEST.\nNext line", None]
    name = "word_bpe_49k.json"
    assert tokenizer_and_encoder(name)[1].encode(pa.array(texts)) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_fit_repeats_satisfies_optimality_conditions():
    histogram = np.random.default_rng(0).integers(1, 1000, 65) * (np.arange(65) > 0)
    patterns = find_exact_fit_patterns(histogram)
    repeats = fit_repeats(patterns, histogram, tolerance=1e-7)
    slot_counts = np.bincount(patterns.ravel(), np.repeat(repeats, 3), 65)
    gradients = (np.linspace(0, 1, 65) * (histogram - slot_counts))[patterns].sum(
        axis=1
    )
    assert (
        repeats.min() >= 0
        and gradients.max() < 1e-5
        and np.abs(gradients[repeats > 0]).max() < 1e-5
    )


def test_plan_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount(
        [51] * 600 + [27] * 600 + [22] * 600 + [28] * 600 + [36] * 1200, minlength=101
    )
    assert sorted(plan_sequences(histogram)) == [
        ((36, 36, 28), 600),
        ((51, 27, 22), 600),
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40))
def test_plan_allocates_one_slot_per_piece(piece_counts):
    slot_counts = Counter()
    for pattern, n_sequences in plan_sequences(np.array([0, *piece_counts])):
        assert sum(pattern) <= len(piece_counts) and n_sequences > 0
        for length in pattern:
            slot_counts[length] += n_sequences
    assert slot_counts == Counter(dict(enumerate(piece_counts, 1)))


def test_packs_edge_case_documents_without_losing_tokens(spark):
    rows = packed_pieces(
        with_clashing_columns(documents(spark, edge_case_documents()))
    ).collect()
    assert_same_rows((row[:5] for row in rows), expected_pieces(edge_case_documents()))
    count_gapless_sequences(rows, 1024)
    assert packed_pieces(documents(spark, [])).collect() == []


def test_sequences_concatenate_document_token_ids(spark):
    docs = [(n, "word " * n) for n in range(16)]
    for row in build_sequences(
        assign_to_sequences(
            split_into_pieces(documents(spark, docs), tokenizer_file(), 2, 20), 20
        )
    ).collect():
        assert row.ids == b"".join(
            reference_token_ids(docs[doc_id][1]) + b"\2\0\0\0" for doc_id in row.doc_ids
        )


def test_large_capacity_is_planned_with_quantized_lengths(spark):
    rng = random.Random(3)
    lengths = [5003] * 700 + [rng.randint(1, 3000) for _ in range(400)]
    rows = assign_to_sequences(
        with_clashing_columns(table(spark, list(zip(lengths)), "length BIGINT")), 5003
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_gapless_sequences(rows, 5003) <= 1.01 * sum(lengths) / 5003
    assert_columns_preserved(rows)
    with pytest.raises(ValueError, match="2 pieces"):
        assign_to_sequences(table(spark, [(None,), (11,), (3,)], "length BIGINT"), 10)


def test_query_packs_all_tokens_with_low_padding_overhead(spark):
    rows = packed_documents(spark, shared_tables_dir("sf0.01")).collect()
    assert_same_rows(
        (row[:5] for row in rows),
        expected_pieces(read_shared_rows("documents", "doc_id", "text")),
    )
    assert count_gapless_sequences(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )
