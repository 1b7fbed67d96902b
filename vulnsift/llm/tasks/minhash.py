"""Shingling, MinHash signatures, and pairwise document comparison within bounded-size tiles."""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from vulnsift.llm.tasks.texts import (
    NON_SPACE,
    lengths_to_offsets,
    iter_text_slices,
    sorted_distinct,
    iter_sorted_groups,
    split_words,
    hash_words,
)

# Signatures store one byte per MinHash value and are compared in batches.
N_HASHES = 256
HASHES_PER_BATCH = 32

_PERMUTATIONS = np.random.PCG64(0).random_raw(N_HASHES).astype(np.uint32) | np.uint32(1)
# 2**64 and 2**32 divided by the golden ratio: the standard odd multipliers for Fibonacci hashing.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B9)
_SHINGLES_PER_BATCH = 512


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = split_words(texts, NON_SPACE)
    hashes = hash_words(words)

    def hash_windows(values: np.ndarray, length: int) -> np.ndarray:
        combined = values[: max(0, len(values) - length + 1)]
        for offset in range(1, length):
            combined = combined * _MIX_64 + values[offset : offset + len(combined)]
        return combined

    shingles = hash_windows(hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        is_short = end - start < width
        yield (
            hash_windows(hashes[start:end], end - start)
            if is_short
            else sorted_distinct(shingles[start : end - width + 1])
        )


def shingle_rows(
    width: int, nodes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each ``(node, label, text)`` into one ``(node, label, n_shingles, shingle)`` row per distinct shingle."""
    for chunk in (
        batch[rows] for batch in nodes for rows in iter_text_slices(batch["text"])
    ):
        sets = list(shingle_sets(chunk["text"], width))
        sizes = np.array([len(shingles) for shingles in sets])
        node_cols = dict(
            node=chunk["node"].to_numpy(),
            label=chunk["label"].to_numpy(),
            n_shingles=sizes,
        )
        repeated = {
            name: np.repeat(values, sizes) for name, values in node_cols.items()
        }
        yield pa.record_batch(
            repeated | dict(shingle=np.concatenate(sets).view(np.int64))
        )


def numbered_shingle_sets(texts: pa.Array, width: int) -> tuple[list[np.ndarray], int]:
    """Return each text's set of dictionary-encoded shingle ids, and an exclusive upper bound on the ids.

    Every text must contain at least one word. Unlike hashes, the ids cannot collide.
    """
    words = split_words(texts, NON_SPACE)
    padded = np.insert(words.ids, np.repeat(words.bounds[1:], width - 1), -1)
    windows = np.lib.stride_tricks.sliding_window_view(padded, width).copy()
    packed = pa.Array.from_buffers(
        pa.binary(width * windows.itemsize), len(windows), [None, pa.py_buffer(windows)]
    )
    encoded = packed.dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(np.diff(words.bounds) - width + 1, 1)
    return [
        sorted_distinct(shingle_ids[start:end]) for start, end in zip(starts, ends)
    ], len(encoded.dictionary)


def compute_signature(shingles: np.ndarray) -> bytes:
    """Return one byte of the minimum hash under each permutation (Li and König, "b-Bit Minwise Hashing")."""
    minima = np.full(N_HASHES, 2**32 - 1, np.uint32)
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        np.minimum(
            minima,
            (hashes[start : start + _SHINGLES_PER_BATCH] * _PERMUTATIONS).min(axis=0),
            out=minima,
        )
    return (minima * _MIX_32 >> 24).astype(np.uint8).tobytes()


def sketches(width: int, texts: pa.Array) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield the size, 128-bit digest and MinHash signature of each text's shingle set."""
    for shingles in shingle_sets(texts, width):
        yield len(shingles), xxhash.xxh3_128_digest(shingles), compute_signature(
            shingles
        )


def min_matches_per_batch(threshold: float, miss_probability: float) -> list[int]:
    """Return the minimum matching bytes needed after each batch for a similarity >= ``threshold`` to stay plausible.

    A byte matches with probability ``s + (1 - s) / 256`` at similarity ``s``. Under a uniform prior, ``m`` matches of
    ``n`` give that probability a Beta posterior, whose mass above ``p`` is ``P(Binomial(n + 1, p) <= m)``.
    """
    p = threshold + (1 - threshold) / 256

    def compute_min_matches(n: int) -> int:
        tails = accumulate(
            math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)
        )
        return sum(tail < miss_probability for tail in tails)

    return [
        compute_min_matches(n)
        for n in range(HASHES_PER_BATCH, N_HASHES + 1, HASHES_PER_BATCH)
    ]


class SimilarityVerifier:
    """Finds near-duplicate documents within tiles. Pairs stay in memory; the output has at most one row per input row.

    Input rows must be sorted by ``tile``. Each also has a ``node``, its ``signature``, and a component ``label`` shared
    by nodes already known to be connected.
    """

    def __init__(
        self,
        width: int,
        percent: int,
        bands: int,
        rows_per_band: int,
        miss_probability: float,
    ):
        self._width = width
        self._percent = percent
        self._band_shape = (bands, rows_per_band)
        self._needed = min_matches_per_batch(percent / 100, miss_probability)

    def credible_pairs(
        self, signatures: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unconnected candidate pairs that pass every batch of the sequential test, sorted by left index."""
        left, right = np.nonzero(labels[:, None] < labels)
        n_matches = np.zeros(len(left), np.int16)
        for start, min_matches in zip(
            range(0, N_HASHES, HASHES_PER_BATCH), self._needed
        ):
            batch = signatures[:, start : start + HASHES_PER_BATCH]
            n_matches += (
                (batch.take(left, axis=0) == batch.take(right, axis=0))
                .view(np.uint8)
                .sum(1, np.uint8)
            )
            if not (is_candidate := n_matches >= min_matches).all():
                left = left[is_candidate]
                right = right[is_candidate]
                n_matches = n_matches[is_candidate]
            if not len(left):
                break
        return left, right

    def _tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for _, tile_batches in iter_sorted_groups(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            signatures = np.frombuffer(
                b"".join(tile["signature"].to_pylist()), np.uint8
            ).reshape(-1, N_HASHES)
            yield tile, signatures, tile["label"].to_numpy().copy()

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the rows that belong to a candidate pair in their tile. Only their texts need to be fetched."""
        for tile, signatures, labels in self._tiles(batches):
            has_candidate = np.zeros(len(tile), bool)
            for side in self.credible_pairs(signatures, labels):
                has_candidate[side] = True
            if has_candidate.any():
                yield from zip(*tile.filter(has_candidate).to_pydict().values())

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest for each tile, verified by exact Jaccard similarity on ``text``.

        Only pairs that share an LSH band are linked, so the result does not depend on the other documents in a tile.
        """
        for tile, signatures, labels in self._tiles(batches):
            left, right = self.credible_pairs(signatures, labels)
            sets, n_distinct = numbered_shingle_sets(tile["text"], self._width)
            nodes = tile["node"].to_pylist()
            in_current_set = np.zeros(n_distinct, bool)
            sizes = np.array([len(shingles) for shingles in sets])
            bands = signatures[:, : math.prod(self._band_shape)].reshape(
                -1, *self._band_shape
            )

            for i, candidates in enumerate(
                np.split(right, np.searchsorted(left, np.arange(1, len(nodes))))
            ):
                if not len(candidates := candidates[labels[candidates] != labels[i]]):
                    continue
                in_current_set[sets[i]] = True
                is_shared = in_current_set[
                    np.concatenate([sets[j] for j in candidates.tolist()])
                ]
                in_current_set[sets[i]] = False
                n_shared = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                for j in candidates[
                    100 * n_shared
                    >= self._percent * (sizes[i] + sizes[candidates] - n_shared)
                ]:
                    if (
                        labels[j] != labels[i]
                        and (bands[i] == bands[j]).all(axis=1).any()
                    ):
                        labels[labels == labels[j]] = labels[i]
                        yield nodes[j], nodes[i]
