"""SQL expressions over spans: structs of zero-based code point offsets, ``start`` inclusive and ``end`` exclusive.

These run in near-linear time on long texts with many spans, where naive implementations are quadratic.
"""

from vulnsift.functions.sql import let

_BLOCK = 256


def to_utf32(text: str) -> str:
    """Encode text as fixed-width UTF-32 for random access. `substring` on a string scans from the start every time."""
    return f"encode({text}, 'UTF-32')"


def slice_utf32(encoded: str, start: str, end: str) -> str:
    """Decode a slice of `to_utf32` output. The decoder strips a leading BOM, so prepend one to keep the slice intact."""
    return f"decode(concat(X'0000FEFF', substring({encoded}, 4 * ({start}) + 1, 4 * (({end}) - ({start})))), 'UTF-32')"


def exclusive_scan(values: str, combine: str = "{} + {}") -> str:
    """Build SQL for an exclusive scan over non-negative integers, by default a prefix sum.

    Appending copies the array, so the scan runs in small blocks, each seeded from a scan of the block totals.
    """

    def scan(array: str, seed: str) -> str:
        step = combine.format("element_at(totals, -1)", "term")
        return f"aggregate({array}, array({seed}), (totals, term) -> array_append(totals, {step}))"

    blocks = f"transform(sequence(0, size(terms) DIV {_BLOCK}), n -> slice(terms, int(n) * {_BLOCK} + 1, {_BLOCK}))"
    block_totals = f"transform(blocks, block -> aggregate(block, 0, (a, b) -> {combine.format('a', 'b')}))"
    block_scans = f"flatten(transform(blocks, (block, n) -> slice({scan('block', 'carried[n]')}, 1, size(block))))"
    return let(
        "terms",
        values,
        let("blocks", blocks, let("carried", scan(block_totals, "0"), block_scans)),
    )


def group_overlapping_spans(spans: str) -> str:
    """Group transitively overlapping spans into arrays. The input must be sorted by start."""
    prev_max_ends = exclusive_scan("in_order.end", "greatest({}, {})")
    group_starts = f"array_compact(transform({prev_max_ends}, (reach, n) -> IF(in_order[n].start >= reach, n, NULL)))"
    group = (
        "slice(in_order, head + 1, coalesce(get(heads, n + 1), size(in_order)) - head)"
    )
    return let(
        "in_order",
        spans,
        let("heads", group_starts, f"transform(heads, (head, n) -> {group})"),
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace sorted, disjoint spans in ``text``. ``replacement`` can reference the current span as ``span``."""
    gap = slice_utf32("indexed", "coalesce(get(replaced, n - 1).end, 0)", "span.start")
    suffix = slice_utf32(
        "indexed", "element_at(replaced, -1).end", "int(length(indexed) DIV 4)"
    )
    rebuilt = f"concat(array_join(transform(replaced, (span, n) -> concat({gap}, {replacement})), ''), {suffix})"
    return let(
        "replaced",
        spans,
        f"IF(size(replaced) > 0, {let('indexed', to_utf32(text), rebuilt)}, {text})",
    )
