r"""Chat template formatting of training conversations, using only native Spark expressions.

A message is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged into one message,
separated by ``<|im_sep|>``. Text is escaped to prevent marker injection: ``<|`` becomes ``<\|``, ``<\|`` becomes
``<\\|``, and so on; nothing else changes. Roles are URL-encoded. As a result, `parse_turns` recovers turns losslessly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, extend, project
from vulnsift.functions.sql import let, literal, inline_structs, struct
from vulnsift.llm.columns import materialize_for_join
from vulnsift.llm.spans import exclusive_scan, slice_utf32, to_utf32
from vulnsift.session import checkpoint

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Fixed overhead added to each turn's size, so that a byte limit also bounds the number of turns.
_TURN_OVERHEAD_BYTES = 1024
_ORDER = ("unnumbered", "turn", "role", "text")


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def _escape_markers(text: str) -> str:
    return _regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def _unescape_markers(text: str) -> str:
    return _regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _split(text: str, marker: str) -> str:
    return f"split({text}, {literal(marker.replace('|', '[|]'))}, -1)"


def _assign_segments(turns: DataFrame, max_bytes: int) -> DataFrame:
    """Add a ``segment`` column that splits oversized conversations into ranges of consecutive turns; others get 0."""
    sizes = aggregate(
        turns,
        "conv_id",
        n_bytes=f"sum(octet_length(role) + octet_length(text) + {_TURN_OVERHEAD_BYTES}L)",
    )
    oversized = materialize_for_join(
        project(sizes.filter(f"n_bytes > {max_bytes}"), "n_bytes", large_id="conv_id")
    )
    (n_bytes,) = oversized.selectExpr("sum(n_bytes)").first()
    if not n_bytes:
        return extend(turns, segment="0")

    small_df, large_df = (
        turns.join(oversized, F.expr("conv_id <=> large_id"), how)
        for how in ("anti", "semi")
    )
    # The serial column lets duplicate rows span partitions. Both checkpoints keep partitioning stable on task retry.
    indexed_df = checkpoint(extend(large_df, serial="monotonically_increasing_id()"))
    partitioned_df = indexed_df.repartitionByRange(
        math.ceil(n_bytes / max_bytes), "conv_id", *_ORDER, "serial"
    )
    segmented_df = checkpoint(
        extend(partitioned_df, segment="1 + spark_partition_id()").drop("serial")
    )
    return extend(small_df, segment="0").unionByName(segmented_df)


def _format_turns(target_role: str) -> str:
    """Build the output struct from the sorted SQL array ``turns``, whose roles and texts are already encoded."""

    def is_message_start(index: str) -> str:
        return f"NOT get(turns, {index} - 1).role <=> turns[{index}].role"

    message_starts = (
        "aggregate(sequence(0, size(turns) - 1), CAST(array() AS ARRAY<INT>), "
        f"(found, place) -> IF({is_message_start('place')}, array_append(found, place), found))"
    )
    message_turns = (
        "slice(turns, head + 1, coalesce(get(heads, place + 1), size(turns)) - head)"
    )
    body = f"array_join({message_turns}.text, {literal(SEPARATOR)})"
    message = (
        f"concat({literal(START)}, turns[head].role, '\\n', {body}, {literal(END)})"
    )

    header_length = (
        f"IF(place = 0, 0, {len(END)}) + {len(START)} + length(one.role) + 1"
    )
    prefix_length = (
        f"IF({is_message_start('place')}, {header_length}, {len(SEPARATOR)})"
    )
    offsets = exclusive_scan(
        f"transform(turns, (one, place) -> {prefix_length} + length(one.text))"
    )
    span = let(
        "first",
        f"ahead[place] + {prefix_length}",
        struct(start="first", end="first + length(one.text)"),
    )
    spans = f"transform(turns, (one, place) -> IF(one.role = url_encode({literal(target_role)}), {span}, NULL))"

    fields = struct(
        n_messages="size(heads)",
        text=f"array_join(transform(heads, (head, place) -> {message}), '')",
        loss_spans=let("ahead", offsets, f"array_compact({spans})"),
    )
    return let("heads", message_starts, fields)


def format_conversations(
    turns: DataFrame, target_role: str = "assistant", max_bytes: int = 8 << 20
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, segment, n_messages, text, loss_spans)``.

    ``loss_spans`` is the loss mask: one span of the formatted text per ``target_role`` turn, excluding markers.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept, rows with a null ``conv_id`` form one conversation, and other columns are ignored.

    Args:
        max_bytes: Conversations up to this size produce one row with ``segment`` 0. Larger ones are split into
            self-contained rows of roughly this size, ordered by their positive ``segment`` numbers.
    """
    normalized_df = project(
        turns,
        "conv_id",
        "turn",
        unnumbered="turn IS NULL",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
    )
    sorted_turns = f"sort_array(collect_list(struct({', '.join(_ORDER)})))"
    grouped_df = aggregate(
        _assign_segments(normalized_df, max_bytes),
        "conv_id",
        "segment",
        collected=sorted_turns,
    )
    encoded = f"transform(collected, one -> {struct(role='url_encode(one.role)', text=_escape_markers('one.text'))})"
    return grouped_df.selectExpr(
        "conv_id",
        "segment",
        inline_structs([let("turns", encoded, _format_turns(target_role))]),
    )


def parse_turns(text: str) -> str:
    """Build SQL that parses formatted text into an array of ``(role, text)`` structs, splitting merged turns."""
    body = f"substring(message, length(header) + 2, length(message) - length(header) - {1 + len(END)})"
    turn = struct(role="url_decode(header)", text=_unescape_markers("part"))
    turns = let(
        "header",
        "substring_index(message, '\\n', 1)",
        f"transform({_split(body, SEPARATOR)}, part -> {turn})",
    )
    return f"flatten(transform(array_remove({_split(text, START)}, ''), message -> {turns}))"


def extract_masked_text(text: str, loss_spans: str) -> str:
    """Build SQL that unescapes the text covered by the loss mask and concatenates it without separators."""
    parts = f"transform({loss_spans}, span -> {_unescape_markers(slice_utf32('indexed', 'span.start', 'span.end'))})"
    return let("indexed", to_utf32(text), f"array_join({parts}, '')")
