"""Pack tokenised documents into as few fixed-capacity sequences as possible, splitting only oversized documents.

`split_into_pieces` tokenises, `assign_to_sequences` applies the patterns from `packing_plan`, and `build_sequences`
concatenates the token ids. Ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, extend, project
from vulnsift.llm.columns import (
    unique_column_name,
    map_to_rows,
    broadcast_model,
    with_struct_fields,
)
from vulnsift.llm.packing_plan import Plan, plan_sequences
from vulnsift.llm.tasks import tokens
from vulnsift.session import checkpoint, get_shuffle_partitions

# Larger capacities are planned in units of several tokens, which wastes under 0.1% of a sequence per piece.
PLANNED_LENGTHS = 1024


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise and split documents, returning one ``(doc_id, piece, start, length, ids)`` row per piece.

    ``eos_id`` is appended to each document's token ids, so a null or empty text yields one single-token piece. Only
    documents over the capacity are split, and every piece but the first is full. ``piece`` is zero-based, and ``start``
    is its token offset in the document. Each row is a separate document, even if its ``doc_id`` is duplicated or null.

    Args:
        tokenizer_file: A JSON file for the ``tokenizers`` library. Only the driver needs to be able to read it.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = broadcast_model(
        docs.sparkSession,
        tokens.Encoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )
    texts = project(docs, "doc_id", text="make_valid_utf8(text)")
    schema = f"doc_id {texts.dtypes[0][1]}, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_to_rows(
        texts,
        lambda batches: tokens.encode_pieces(encoder.value, capacity, eos_id, batches),
        schema,
    )


def _build_slot_table(spark: SparkSession, plan: Plan) -> DataFrame:
    """Build a lookup table from piece size and rank range to a run of sequences and the pieces per sequence.

    The plan has a few patterns per planned length, so this table is small regardless of the number of pieces.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, n_sequences in plan:
        for size, per_sequence in Counter(pattern).items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + per_sequence * n_sequences,
                    first_sequence,
                    per_sequence,
                )
            )
            next_rank[size] += per_sequence * n_sequences
        first_sequence += n_sequences
    columns = ["size", "first_rank", "end_rank", "first_sequence", "per_sequence"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )


def assign_to_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Append ``sequence_id`` and ``offset``. Raise ValueError unless every ``length`` is from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Only the length histogram is collected.
    Pieces of each size are salted into buckets (``lane``) and ranked within them, so a skewed size, such as that of
    full pieces, is spread over all tasks. The assignment order of equal-length pieces is unspecified.
    """
    spark = pieces.sparkSession
    unit = math.ceil(capacity / PLANNED_LENGTHS)
    max_size = capacity // unit
    size_sql = f"IF(length BETWEEN 1 AND {capacity}, least(ceil(length / {unit}), {max_size}), NULL)"
    sized_pieces = checkpoint(
        project(
            pieces,
            piece="struct(*)",
            size=size_sql,
            serial="monotonically_increasing_id()",
        )
    )

    counts = dict(aggregate(sized_pieces, "size", n_pieces="count(*)").collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = plan_sequences(
        np.array([counts.get(size, 0) for size in range(max_size + 1)])
    )

    salted = extend(
        sized_pieces, lane=f"pmod(xxhash64(serial), {get_shuffle_partitions(spark)})"
    )
    rank_offsets = project(
        aggregate(salted, "size", "lane", n_pieces="count(*)"),
        "size",
        "lane",
        ahead="sum(n_pieces) OVER (PARTITION BY size ORDER BY lane) - n_pieces",
    )
    ranked = extend(
        salted,
        in_lane="row_number() OVER (PARTITION BY size, lane ORDER BY serial) - 1",
    )
    ranked = extend(ranked.join(rank_offsets, ["size", "lane"]), rank="ahead + in_lane")
    assigned = ranked.join(F.broadcast(_build_slot_table(spark, plan)), "size").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = extend(
        assigned, sequence_id="first_sequence + (rank - first_rank) DIV per_sequence"
    )

    cumulative_length = "sum(piece.length) OVER (PARTITION BY sequence_id ORDER BY size DESC, rank ROWS UNBOUNDED PRECEDING)"
    position_col = unique_column_name(pieces, "place")
    assigned = extend(assigned, offset=f"{cumulative_length} - piece.length")
    return with_struct_fields(
        assigned.selectExpr(
            "piece.*", f"struct(sequence_id, offset) AS {position_col}"
        ),
        F.col(position_col),
    ).drop(position_col)


def build_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    grouped = aggregate(
        assigned_pieces,
        "sequence_id",
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return project(
        grouped,
        "sequence_id",
        ids="aggregate(pieces, X'', (joined, piece) -> concat(joined, piece.ids))",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )
