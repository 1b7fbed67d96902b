"""A prefilter that uses word n-gram hashes to select which automata need to scan each text."""

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa

from vulnsift.llm.tasks.automaton import window_size
from vulnsift.llm.tasks.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    hash_words,
)

# One mask bit per automaton. Their combined hashes use about as much memory as a single automaton.
AUTOMATA_PER_SIEVE = 32

# 2**64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_WINDOW = 16


def _iter_ngram_hashes(
    words: TokenizedTexts, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the hashes of all word n-grams of that size. N-grams may cross text boundaries."""
    word_hashes = hash_words(words)
    ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[size - 1 :]
        if size in sizes:
            yield size, ngram_hashes


def _iter_window_hashes(
    items: pa.Array, window: int, item_coverage: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size used by the items, with the hashes of the windows of that size."""
    words = split_words(items, ALPHANUMERIC)
    lengths = np.diff(words.bounds)
    sizes = [window_size(length, window, item_coverage) for length in lengths.tolist()]
    n_remaining = np.repeat(words.bounds[1:], lengths) - np.arange(len(words.ids))
    size_per_word = np.repeat(sizes, lengths)
    for size, ngram_hashes in _iter_ngram_hashes(words, set(sizes)):
        yield size, ngram_hashes[
            np.flatnonzero((size_per_word == size) & (n_remaining >= size))
        ]


class WindowPrefilter:
    """A sorted index from window hashes to bitmasks of the automata that contain each window.

    A hash collision only causes an unnecessary automaton scan, so it never adds or drops a match.
    """

    def __init__(
        self, items_by_automaton: Sequence[pa.Array], window: int, item_coverage: float
    ):
        self._sizes = set()
        hashes = [np.empty(0, np.uint64)]
        masks = [np.empty(0, np.uint32)]
        for bit, items in enumerate(items_by_automaton):
            for size, window_hashes in _iter_window_hashes(
                items, window, item_coverage
            ):
                self._sizes.add(size)
                hashes.append(window_hashes)
                masks.append(np.full(len(window_hashes), 1 << bit, np.uint32))
        self._hashes, positions = np.unique(np.concatenate(hashes), return_inverse=True)
        self._masks = np.zeros(len(self._hashes), np.uint32)
        np.bitwise_or.at(self._masks, positions, np.concatenate(masks))

        # A bitmap indexed by hash prefix rejects most n-grams before the more expensive binary search.
        self._n_digits = (_SLOTS_PER_WINDOW * (len(self._hashes) + 1)).bit_length()
        self._taken = np.zeros(1 << (self._n_digits - 3), np.uint8)
        np.bitwise_or.at(self._taken, *self._slots(self._hashes))

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = (hashes >> np.uint64(64 - self._n_digits)).view(np.int64)
        return prefixes >> 3, np.uint8(1) << (prefixes & 7).astype(np.uint8)

    def scan(self, texts: pa.Array) -> Iterator[tuple[int]]:
        """Return one bitmask per text, marking the automata that may match a window in it."""
        words = split_words(texts, ALPHANUMERIC)
        masks = np.zeros(len(texts), np.uint32)
        for size, ngram_hashes in _iter_ngram_hashes(words, self._sizes):
            byte_idx, bits = self._slots(ngram_hashes)
            starts = np.flatnonzero(self._taken[byte_idx] & bits)
            positions = (
                np.searchsorted(self._hashes, ngram_hashes[starts], side="right") - 1
            )
            text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
            is_match = (self._hashes[positions] == ngram_hashes[starts]) & (
                starts + size <= words.bounds[text_idx + 1]
            )
            np.bitwise_or.at(
                masks, text_idx[is_match], self._masks[positions[is_match]]
            )
        return zip(masks.tolist())
