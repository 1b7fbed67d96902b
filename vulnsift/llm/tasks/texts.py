"""Utilities for flattening and tokenizing Arrow string arrays, and for grouping sorted record batches."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes are.
ALPHANUMERIC = np.array(
    [value >= 0x80 or bytes([value]).isalnum() for value in range(256)]
)
NON_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are ``ids[bounds[i] : bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray

    def character_spans(
        self, text_idx: int, word_spans: list[tuple[int, int]]
    ) -> list[list[int]]:
        """Convert half-open word ranges in one text to half-open code point ranges."""
        if not word_spans:
            return []
        starts, ends = (np.array(word_spans) + self.bounds[text_idx]).T
        text_start = self.text_offsets[text_idx]
        byte_spans = (
            np.column_stack([self.byte_starts[starts], self.byte_ends[ends - 1]])
            - text_start
        )
        continuations = np.flatnonzero(
            self.data[text_start : self.text_offsets[text_idx + 1]] & 0xC0 == 0x80
        )
        return (byte_spans - np.searchsorted(continuations, byte_spans)).tolist()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array, reversing `flatten_to_bytes`. Offsets must fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about `SLICE_BYTES` each, to keep intermediate arrays small. Texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*boundaries, len(texts)]))


def iter_and_release_memory(results: Iterable) -> Iterator:
    """Yield the results, then release unused Arrow memory, which a reused worker would otherwise retain."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedTexts:
    """Tokenize each ASCII-lowercased text into maximal runs of word bytes."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    in_word = word_byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = strings_from_bytes(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), bounds, starts, ends, data, offsets
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. For integers, this is several times faster than the hash-based `numpy.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Group batches already sorted by the integer column ``key`` into ``(value, batch iterator)`` pairs."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch[key].to_numpy()
            boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return groupby(split_by_key(), lambda chunk: chunk[key][0].as_py())


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash of every word. Hashes are stable across batches."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.ids]
