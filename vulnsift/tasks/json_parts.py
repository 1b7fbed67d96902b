"""Split a JSON document containing one large array into smaller documents, each holding a slice of that array.

Only brackets, quotes and commas are scanned. The parts are validated and parsed in the JVM: the document is valid
if and only if all of its parts are valid.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np

_QUOTE, _COMMA, _LIST = b'",['
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'",[]{}'))
_DEPTH_DELTA = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_NEXT_ELEMENT_RE = re.compile(rb"\s*+[^\],]")


def _scan_structural_chars(
    chunks: Iterable[bytes],
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(chunk, offsets, tokens, depths)`` for each chunk's brackets and commas outside string literals.

    ``depths`` holds the nesting depth after each token.
    """
    depth, n_quotes, is_escaped = 0, 0, False
    for chunk in chunks:
        masked_chunk = (
            (b"_" + chunk[1:] if is_escaped else chunk)
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")
        )
        data = np.frombuffer(masked_chunk, np.uint8)
        offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[data])
        is_quote = data[offsets] == _QUOTE
        offsets = offsets[~is_quote & ((n_quotes + np.cumsum(is_quote)) % 2 == 0)]
        depth_deltas = _DEPTH_DELTA[data[offsets]]
        yield chunk, offsets, data[offsets], depth + np.cumsum(depth_deltas)
        depth = depth + depth_deltas.sum()
        n_quotes = n_quotes + is_quote.sum()
        is_escaped = masked_chunk.endswith(b"\\")


def split_document(
    chunks: Iterable[bytes], field: str | None, part_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(first_position, part)``, where the position is the index of the part's first element in the full array.

    Every part repeats the content before the array, and the last part includes the content after it. A document that
    is small or has no matching array is yielded as a single part.

    Args:
        field: Top-level key of the array, which must be unique, or None if the document itself is the array.
    """
    array_depth, closing_brackets = (2, b"]}") if field else (1, b"]")
    key_pattern = re.compile(
        rf'"{re.escape(field)}"\s*:\s*\Z'.encode() if field else b""
    )
    buffer, array_start, array_closed = bytearray(), None, False
    first_position = n_commas = 0
    for chunk, offsets, tokens, depths in _scan_structural_chars(chunks):
        offsets = offsets + len(buffer)
        buffer += chunk
        if array_start is None:
            array_offsets = offsets[
                (tokens == _LIST) & (depths == array_depth)
            ].tolist()
            array_start = next(
                (
                    offset + 1
                    for offset in array_offsets
                    if key_pattern.search(buffer, 0, offset)
                ),
                None,
            )
        if array_start is None or array_closed:
            continue

        is_past_array = np.logical_or.accumulate(
            (offsets >= array_start) & (depths < array_depth)
        )
        comma_offsets = offsets[
            (offsets >= array_start)
            & ~is_past_array
            & (tokens == _COMMA)
            & (depths == array_depth)
        ].tolist()
        # Split only at a comma with an element on both sides. Dropping a stray comma would hide a syntax error.
        if len(buffer) > part_bytes and _NEXT_ELEMENT_RE.match(buffer, array_start):
            for index in reversed(range(len(comma_offsets))):
                if _NEXT_ELEMENT_RE.match(buffer, comma_offsets[index] + 1):
                    yield first_position, bytes(
                        buffer[: comma_offsets[index]]
                    ) + closing_brackets
                    del buffer[array_start : comma_offsets[index] + 1]
                    first_position = n_commas + index + 1
                    break
        n_commas = n_commas + len(comma_offsets)
        array_closed = is_past_array.any()
    yield first_position, bytes(buffer)
