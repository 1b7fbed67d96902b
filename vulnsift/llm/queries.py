"""Queries that apply the corpus operators to a directory of Parquet tables, as functions of ``(spark, data_dir)``.

Texts, ids and files are hashed so that two runs can be compared cheaply, row by row.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vulnsift.frames import aggregate, extend, project
from vulnsift.functions.sql import literal, struct
from vulnsift.llm import (
    chat,
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    packing,
    pii,
    top_k,
    toxicity,
    warc,
)
from vulnsift.session import new_scratch_dir

# Hold out a third of the documents from training for model evaluation.
HELD_OUT = "(crc32(string(doc_id)) % 3 <=> 1)"
TOXIC_SCORE = 0.7
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matching item ids."""
    automata = decontamination.build_automata(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    return project(
        decontamination.find_contamination(
            read_corpus_table(spark, data_dir, "documents"), automata
        ),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )


def _split_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER)
    return packing.split_into_pieces(docs, tokenizer_file, END_OF_DOCUMENT)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return packing.assign_to_sequences(
        project(
            _split_documents(docs, tokenizer_dir),
            "* EXCEPT (ids)",
            ids_crc32="crc32(ids)",
        )
    )


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents as in `packed_pieces`, but return the training sequences with their token ids."""
    return packing.build_sequences(
        packing.assign_to_sequences(_split_documents(docs, tokenizer_dir))
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `packed_pieces` to the documents table."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for every hundredth vector, excluding itself."""
    vectors_df = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output.

    A digest covers a whole conversation, so this is the only step that reassembles the segments of an oversized
    conversation. All other conversations are hashed before the aggregation.
    """
    parsed_df = project(
        chat.format_conversations(turns),
        "conv_id",
        "segment",
        formatted_chars="length(text)",
        turns=chat.parse_turns("text"),
        trained=chat.extract_masked_text("text", "loss_spans"),
    )
    serialized_turns = r"array_join(transform(turns, one -> concat(one.role, '\n', one.text, '\n')), '')"
    hash_inputs = dict(turns_sha256=serialized_turns, loss_sha256="trained")
    segment_exprs = {
        name: f"IF(segment = 0, sha2({text}, 256), {text})"
        for name, text in hash_inputs.items()
    }
    conversations_df = aggregate(
        parsed_df,
        "conv_id",
        n_turns="sum(size(turns))",
        loss_chars="sum(length(trained))",
        formatted_chars="sum(formatted_chars)",
        parts=f"sort_array(collect_list({struct(segment='segment', **segment_exprs)}))",
    )
    digest_template = (
        "IF(parts[0].segment = 0, parts[0].{0}, sha2(array_join(parts.{0}, ''), 256))"
    )
    digests_df = extend(
        conversations_df, **{name: digest_template.format(name) for name in hash_inputs}
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the toxicity probability of each document."""
    scored_df = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    is_toxic = f"score >= {literal(TOXIC_SCORE)}"
    return project(
        scored_df,
        "doc_id",
        held_out=HELD_OUT,
        score="score",
        predicted=f"int({is_toxic})",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.fit_languages(docs.filter(f"NOT {HELD_OUT}"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-confirmed PII spans, plus a list of all detected spans."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"

    docs = read_corpus_table(spark, data_dir, "documents")
    rule_spans = "filter(spans, one -> one.by_rule)"
    return project(
        pii.find_personal_data(docs, pii.fit_detector(pii.planted_examples(docs))),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter({rule_spans}, one -> one.kind = '{kind}')))"
            for kind in pii.KINDS
        },
        base_sha256=f"sha2({serialize_spans(rule_spans)}, 256)",
        spans=serialize_spans("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the smallest id among those that are, step by step, 75% like it."""
    return near_duplicates.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory, then read them back and summarize each record.

    The table has no fetch timestamps, so every record is dated at the Unix epoch.
    """
    archive_dir = new_scratch_dir(spark, "archive")
    warc.write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.fromtimestamp(0, UTC),
    )
    payload_exprs = dict(
        payload_bytes="bigint(length(payload))", payload_digest="sha1(payload)"
    )
    records_df = warc.resolve_revisits(
        warc.read_warc(spark, archive_dir), **payload_exprs
    )
    return records_df.select("page_id", *payload_exprs, "record_type", "refers_to")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from lower-id documents, and hash the remaining text."""
    deduplicated_df = line_dedup.dedupe_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return project(
        deduplicated_df,
        "doc_id",
        "n_lines",
        "n_dropped",
        kept_sha256="sha2(coalesce(text, ''), 256)",
    )
