"""End-to-end tests for the corpus pipeline. All documents, insults and benchmark items are synthetic."""

import random
import zlib
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_same_rows
from vulnsift.llm import queries

TOXIC = 1000
SHARES_A_LINE = 1001
NEAR_COPY = 1002
QUOTES_AN_ITEM = 1003


@pytest.fixture
def folder(spark, tmp_path) -> tuple[str, list[tuple]]:
    """Write input tables with clean documents, labelled toxic documents, and one target document per stage."""
    rng = random.Random(1)

    def random_text(n_words: int = 60) -> str:
        return " ".join(random_words(rng, n_words, 300))

    benchmark_item = random_text(15)
    clean_docs = [
        (doc_id, random_text()) for doc_id in range(200)
    ] + edge_case_documents()
    toxic_docs = [
        (doc_id, f"{random_text()} grumblick {random_text(5)} ölzork")
        for doc_id in [*range(200, 240), TOXIC]
    ]
    target_docs = [
        (SHARES_A_LINE, f"{clean_docs[0][1]}\nits own last line"),
        (NEAR_COPY, f"{clean_docs[1][1]} indeed"),
        (QUOTES_AN_ITEM, f"{'filler ' * 30}{benchmark_item}."),
    ]
    tables = dict(
        documents=documents(spark, clean_docs + toxic_docs + target_docs).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        labels=table(
            spark,
            [(doc_id, int(doc_id >= 200)) for doc_id in range(240)],
            "doc_id BIGINT, toxic INT",
        ),
        benchmark=table(
            spark, [(1, benchmark_item), (None, None)], "item_id BIGINT, text STRING"
        ),
    )
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(
            str(tmp_path / "full" / f"{name}.parquet")
        )
        df.limit(0).write.parquet(str(tmp_path / "empty" / f"{name}.parquet"))
    return str(tmp_path), clean_docs


def test_each_stage_changes_only_its_target_documents(spark, folder, tmp_path):
    root, clean_docs = folder
    docs_df = spark.read.parquet(f"{root}/full/documents.parquet")
    rows_by_stage, schema = {}, docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, f"{root}/full").write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = docs_df.collect()
        assert docs_df.schema == schema or name == "packing"

    def get_target_texts(stage_name: str) -> dict:
        return {
            row.doc_id: row.text
            for row in rows_by_stage[stage_name]
            if row.doc_id in range(200, 2000)
        }

    assert (
        set(get_target_texts("toxicity"))
        == set(get_target_texts("line_dedup"))
        == {SHARES_A_LINE, NEAR_COPY, QUOTES_AN_ITEM}
    )
    assert get_target_texts("line_dedup")[SHARES_A_LINE] == "its own last line"
    assert set(get_target_texts("near_dedup")) == {SHARES_A_LINE, QUOTES_AN_ITEM}
    final_rows = rows_by_stage["decontamination"]
    edited_docs = [
        (SHARES_A_LINE, "its own last line"),
        (QUOTES_AN_ITEM, "filler " * 30 + "."),
    ]
    assert_same_rows((row[:2] for row in final_rows), {*clean_docs, *edited_docs})
    assert all(
        row.n_chars == len(row.text) for row in final_rows if row.text is not None
    )
    assert_columns_preserved(final_rows)
    assert_same_rows(
        ([row.doc_id] for row in rows_by_stage["packing"] if row.piece == 0),
        (row[:1] for row in final_rows),
    )


def test_cli_writes_token_ids_for_all_retained_documents(spark, folder, tmp_path):
    output_dir = tmp_path / "prepared"
    corpus_pipeline.main(
        ["--input", f"{folder[0]}/full", "--output", str(output_dir)], spark
    )
    (cleaned_path,), (packed_path,) = (
        list((output_dir / stage).iterdir())
        for stage in ("decontamination", "sequences")
    )

    pieces = [
        (doc_id, zlib.crc32(row.ids[4 * start : 4 * end]))
        for row in spark.read.parquet(str(packed_path)).collect()
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, 1024]))
    ]
    expected = (
        queries.packed_pieces(spark.read.parquet(str(cleaned_path)))
        .select("doc_id", "ids_crc32")
        .collect()
    )
    assert_same_rows(pieces, expected)
    assert {doc_id for doc_id, _ in pieces} & set(range(200, 2000)) == {
        SHARES_A_LINE,
        QUOTES_AN_ITEM,
    }


def test_empty_input_produces_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder[0]}/empty").collect() == []
