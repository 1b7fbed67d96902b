"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    read_shared_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm.pii import (
    KINDS,
    find_personal_data,
    fit_detector,
    planted_examples,
    redact_personal_data,
)
from vulnsift.llm.queries import read_corpus_table, personal_data_spans

REDACTIONS = {
    "Ask jane.roe@example.org or +1 (202) 555-0142 😀.": "Ask [EMAIL] or [PHONE] 😀.",
    "😀 root@192.0.2.17 has both kinds": "😀 [EMAIL] has both kinds",
    "Try jroe [at] example [dot] org today": "Try [EMAIL] today",
    "It is jane at example dot com, I think": "It is [EMAIL], I think",
    "Seen from 198[.]51[.]100[.]7 twice": "Seen from [IP] twice",
    "Routed to 2001:db8:85a3::8a2e:370:7334 then": "Routed to [IP] then",
    "Paid with 3782 822463 10005 today": "Paid with [CARD] today",
    "Card 4111 1111 1111 1111 12/29 works": "Card [CARD] 12/29 works",
    "Ring (202) 555-0142 or 202-555-0187.": "Ring [PHONE] or [PHONE].",
    "Phone: 2025550142": "Phone: [PHONE]",
}
NON_PII_TEXTS = [
    "Order 2025550142 shipped on 2024-11-05 at 12:30:45.",
    "ISBN 978-3-16-148410-0, version 10.0.19045.3803, pages 120-135",
    "We met at noon. Then 1 250 000 people saw 3.141592 and 4111 1111 1111 1112.",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        planted_examples(
            read_corpus_table(spark, shared_tables_dir("sf0.001"), "documents")
        )
    )


def test_redacts_pii_variants_and_preserves_non_pii(spark, detector):
    expected = REDACTIONS | {text: text for text in [*NON_PII_TEXTS, None, ""]}
    docs_df = with_clashing_columns(documents(spark, list(enumerate(expected))))
    rows = redact_personal_data(docs_df, detector).orderBy("doc_id").collect()
    assert [row.text for row in rows] == list(expected.values())
    assert_columns_preserved(rows)


def test_rule_spans_match_brute_force_and_model_spans_do_not_overlap(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"0123 .-+@(a😀\n",
        "255.",
        "256.",
        "0001.",
        "4111111111111111",
        "+44 20 7946",
        "a@b.c",
        "1.2.3.4",
        "%_",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 40)))) for n in range(1500)
    ]
    docs += [doc for doc in edge_case_documents() if len(doc[1] or "") < 1000]
    rows = find_personal_data(
        with_clashing_columns(documents(spark, docs)), detector
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert [
            (span.kind, span.start, span.end) for span in row.spans if span.by_rule
        ] == brute_force.find_pii_spans(row.text)
        for model_span in (span for span in row.spans if not span.by_rule):
            assert (
                sum(
                    other.start < model_span.end and model_span.start < other.end
                    for other in row.spans
                )
                == 1
            )


def test_handles_long_texts_and_many_spans(spark, detector):
    texts = [
        "x" * 10**6 + " @",
        "1 " * 50_000,
        "7" * 500_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cc" * 20_000,
    ]
    rows = (
        find_personal_data(documents(spark, list(enumerate(texts))), detector)
        .drop("text")
        .collect()
    )
    assert [sum(span.by_rule for span in row.spans) for row in sorted(rows)] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert max(rows).spans[-1].end == len(texts[-1])


def test_rules_apply_without_training_examples(spark):
    empty_examples = planted_examples(documents(spark, []), n_examples=0)
    assert (
        redact_personal_data(
            documents(spark, [(1, "a@b.c 12")]), fit_detector(empty_examples)
        )
        .first()
        .text
        == "[EMAIL] 12"
    )


def test_plan_has_no_python_udf_or_shuffle(spark, detector, capsys):
    find_personal_data(
        read_corpus_table(spark, shared_tables_dir("sf0.001"), "documents"), detector
    ).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Exchange")
    )
    assert find_personal_data(documents(spark, []), detector).collect() == []


def test_query_matches_brute_force_and_does_not_flag_clean_documents(spark):
    expected, clean_doc_ids = [], set()
    for doc_id, text in read_shared_rows("documents", "doc_id", "text"):
        spans = brute_force.find_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append((doc_id, *counts, brute_force.sha256(serialized_spans)))
        clean_doc_ids |= set() if spans else {doc_id}
    rows = personal_data_spans(spark, shared_tables_dir("sf0.01")).collect()
    assert_same_rows((row[:6] for row in rows), expected)
    assert {row.doc_id for row in rows if not row.spans} == clean_doc_ids
