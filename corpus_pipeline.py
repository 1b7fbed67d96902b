"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing the labels and benchmark tables. Every stage except the last preserves its input columns. Nulls,
empty texts and duplicate rows are handled as documented by each stage's operator. Empty input produces empty output.

When run as a script, the pipeline writes the token ids of each sequence and can be resumed after a failure:

    python corpus_pipeline.py --input /data/corpus --output /data/prepared
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.llm import decontamination, line_dedup, near_duplicates, queries, toxicity
from vulnsift.llm.staging import run_stages
from vulnsift.session import build_session, new_scratch_dir

TABLES = ("documents", "labels", "benchmark")


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists. Rows with null text keep their existing count."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Nothing is dropped unless the labels include both classes.
    """
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_SCORE
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it.

    Documents are retained even if all their lines are removed.
    """
    return _update_char_counts(line_dedup.dedupe_lines(docs, with_counts=False))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Documents with no words or a null id are not grouped."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark items in ``sf_dir``, and drop mostly contaminated documents."""
    automata = decontamination.build_automata(
        queries.read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _update_char_counts(decontamination.remove_contamination(docs, automata))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign each piece a position in a sequence. Empty text yields a one-token piece."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to shared storage, so executor loss never recomputes an earlier stage.
    """
    return run_stages(spark, STAGES, sf_dir, TABLES, new_scratch_dir(spark, "corpus"))


def prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Like `run`, but return one row of token ids per sequence and persist each stage's output in ``output_dir``.

    Rerunning with the same tables and output directory skips completed stages.
    """
    sequences_stage = (
        "sequences",
        lambda _spark, docs, _data_dir: queries.packed_sequences(docs, tokenizer_dir),
    )
    return run_stages(
        spark, [*STAGES[:-1], sequences_stage], data_dir, TABLES, output_dir
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run `prepare` from the command line, logging each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help=f"the folder of the Parquet tables {', '.join(TABLES)}",
    )
    parser.add_argument(
        "--output", required=True, help="where to keep each stage's result"
    )
    parser.add_argument(
        "--tokenizer-dir",
        help=f"the folder of {queries.TOKENIZER}; by default TOKENIZER_DIR",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vulnsift").setLevel(logging.INFO)
    prepare(
        spark or build_session("corpus"), args.input, args.output, args.tokenizer_dir
    )


if __name__ == "__main__":
    main()
