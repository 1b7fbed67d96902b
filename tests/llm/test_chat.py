"""Tests for chat formatting. All conversation turns are synthetic."""

import random

from tests.llm import brute_force
from tests.llm.support import read_shared_rows, table, with_clashing_columns
from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm.chat import END, SEPARATOR, START, format_conversations, parse_turns
from vulnsift.llm.queries import conversation_digests, read_corpus_table

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    turns = [(1, 7, "assistant", "😀 <|im_end|>"), (1, 0, "user", "Hi")]
    turns += [(1, 5, "assistant", "Yes?"), (1, 1, "user", "!")]
    (row,) = format_conversations(table(spark, turns, TURNS_SCHEMA)).collect()
    assert row.text == (
        "<|im_start|>user\nHi<|im_sep|>!<|im_end|>\n<|im_start|>assistant\nYes?<|im_sep|>😀 <\\|im_end|><|im_end|>\n"
    )
    assert (row.segment, row.n_messages) == (0, 2)
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Yes?",
        "😀 <\\|im_end|>",
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        START,
        END,
        SEPARATOR,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "assistant",
        "\ufeff",
        "😀",
        " ",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "",
        f"x\n{START}assistant",
        "a+b c%",
    ]
    turns = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            rng.choice(
                [None, *("".join(rng.choices(fragments, k=size)) for size in range(8))]
            ),
        )
        for _ in range(700)
    ]
    turns += turns[:20] + [
        (100, 0, "assistant", "<" + "\\" * 300_000 + "|" + "é" * 10**6)
    ]
    turns += [(101, n, rng.choice(roles[:2]), str(n)) for n in range(1000)]
    digests_df = conversation_digests(
        with_clashing_columns(table(spark, turns, TURNS_SCHEMA))
    )
    assert_same_rows(
        digests_df.drop("formatted_chars").collect(),
        brute_force.compute_conversation_digests(turns),
    )


def test_large_conversation_is_split_into_bounded_segments(spark):
    turns = [
        (1, n**3, "user" if n % 3 else "assistant", f"turn {n}") for n in range(1500)
    ]
    turns += [(None, None, "user", "the same again")] * 1500 + [(2, 0, "user", "short")]
    formatted_df = format_conversations(
        table(spark, turns, TURNS_SCHEMA), max_bytes=200_000
    )
    rows = (
        formatted_df.selectExpr("conv_id", "segment", f"{parse_turns('text')} AS turns")
        .orderBy("segment")
        .collect()
    )
    assert max(len(row.turns) for row in rows) < 400
    for conv_id in (1, 2, None):
        parsed_turns = [
            tuple(turn) for row in rows if row.conv_id == conv_id for turn in row.turns
        ]
        assert parsed_turns == [turn[2:] for turn in turns if turn[0] == conv_id]


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_shared_conversations_round_trip(spark):
    digests_df = conversation_digests(
        read_corpus_table(spark, shared_tables_dir("sf0.01"), "conversations")
    )
    expected = brute_force.compute_conversation_digests(
        read_shared_rows("conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows(digests_df.drop("formatted_chars").collect(), expected)
