"""Character n-gram extraction and scoring with interpolated Kneser-Ney models.

Texts are lowercased, and each run of characters other than letters and combining marks collapses to one space. An
n-gram is a row of code points. Left-padding it with zeros does not change its hash, so all orders share one table.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vulnsift.llm.tasks.texts import (
    flatten_to_bytes,
    lengths_to_offsets,
    iter_text_slices,
)

MAX_ORDER = 8
PACKED_MODEL_SCHEMA = (
    "lang STRING, is_trial BOOLEAN, mass BINARY, backoff BINARY, alphabet ARRAY<BIGINT>"
)

_MULTIPLIERS = np.random.PCG64(0).random_raw(MAX_ORDER) | np.uint64(1)
_BLANK = ord(" ")
_POSITIONS_PER_BATCH = 3 << 19


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column, multiplier in zip(ngrams.T[::-1], _MULTIPLIERS):
        hashes += column * multiplier
    return hashes


def _normalize_code_point(code: int) -> int:
    return (
        ord(chr(code).lower()[0])
        if unicodedata.category(chr(code))[0] in "LM"
        else _BLANK
    )


def _iter_distinct_ngrams(
    texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct n-grams, with the n-gram id and text index of every predicted position."""
    padding = order - 1
    codes = np.frombuffer(
        "".join(f"{' ' * padding}{text} " for text in texts).encode("utf-32-le"),
        np.uint32,
    )
    char_map = np.zeros(codes.max() + 1, np.uint32)
    char_map[codes] = 1
    char_map[char_map > 0] = [
        _normalize_code_point(code) for code in np.flatnonzero(char_map).tolist()
    ]
    codes = char_map[codes]

    sizes = [padding + len(text) + 1 for text in texts]
    is_padding = np.zeros(len(codes), bool)
    is_padding[lengths_to_offsets(sizes)[:-1, None] + np.arange(padding)] = True
    keep_mask = is_padding | (codes != _BLANK) | np.roll(codes != _BLANK, 1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(codes[keep_mask], codes[:1]), order
    )[:-1]
    text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[keep_mask][
        padding:
    ]
    is_predicted = ~is_padding[keep_mask][padding:]

    for start in range(0, len(windows), _POSITIONS_PER_BATCH):
        chunk = slice(start, start + _POSITIONS_PER_BATCH)
        positions = np.flatnonzero(is_predicted[chunk])
        encoded = pa.array(hash_ngrams(windows[chunk])[positions]).dictionary_encode()
        ids = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[ids] = positions
        yield windows[chunk][unique_idx], ids, text_idx[chunk][positions]


def count_grams(order: int, docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count highest-order n-grams per chunk of ``(lang, set_aside, text)``, yielding ``(lang, set_aside, gram, n)``."""
    for batch in docs:
        for group in (
            pa.Table.from_batches([batch])
            .group_by(["lang", "set_aside"])
            .aggregate([])
            .to_pylist()
        ):
            texts = batch["text"].filter(
                pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group.items())
                )
            )
            for rows in iter_text_slices(texts):
                for ngrams, ids, _ in _iter_distinct_ngrams(
                    texts[rows].to_pylist(), order
                ):
                    group_cols = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    ngram_strings = pa.array(
                        np.ascontiguousarray(ngrams).view(f"U{order}").ravel(),
                        pa.string(),
                    )
                    yield pa.record_batch(
                        group_cols | dict(gram=ngram_strings, n=np.bincount(ids))
                    )


class SortedHashes(NamedTuple):
    """A hash-to-value lookup table that uses binary search and takes 12 bytes per entry."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def from_bytes(cls, packed: bytes) -> "SortedHashes":
        hashes = np.frombuffer(packed, np.uint64, len(packed) // 12)
        return cls(hashes, np.frombuffer(packed, np.float32, offset=hashes.nbytes))

    def __bytes__(self) -> bytes:
        return self.hashes.tobytes() + self.values.tobytes()

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        positions = np.searchsorted(self.hashes[:-1], keys)
        return np.where(self.hashes[positions] == keys, self.values[positions], default)


class KneserNey(NamedTuple):
    """One language's model: ``P(c | context) = mass[context + c] + backoff[context] * P(c | shorter context)``."""

    mass: SortedHashes
    backoff: SortedHashes

    @classmethod
    def of(cls, ngrams: np.ndarray, masses: np.ndarray) -> "KneserNey":
        """Build a model, using each context's remaining probability mass as its backoff weight."""
        hashes = hash_ngrams(ngrams)
        order = np.argsort(hashes)
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[order, :-1]), return_inverse=True
        )
        backoffs = 1 - np.bincount(context_ids, masses[order])
        return cls(
            SortedHashes(hashes[order], masses[order].astype(np.float32)),
            SortedHashes(contexts, backoffs.astype(np.float32)),
        )


def pack_model(order: int, ngrams: pa.Table) -> pa.Table:
    """Serialize one model's ``(lang, is_trial, codes, mass)`` rows into a single `PACKED_MODEL_SCHEMA` row."""
    codes = (
        flatten_to_bytes(ngrams["codes"].combine_chunks())[0]
        .view(">u4")
        .reshape(-1, order)
    )
    model = KneserNey.of(codes, ngrams["mass"].to_numpy())
    packed = dict(
        mass=bytes(model.mass),
        backoff=bytes(model.backoff),
        alphabet=np.unique(codes[:, -1]).tolist(),
    )
    return pa.Table.from_pylist(
        [ngrams.select(["lang", "is_trial"])[:1].to_pylist()[0] | packed]
    )


class LanguageModels(NamedTuple):
    """Kneser-Ney models keyed by language. The lowest order backs off to a uniform distribution over the alphabet."""

    models: dict[str, KneserNey]
    order: int
    alphabet_size: int

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context, for each language."""
        if not ngrams.shape[1]:
            return np.full((len(self.models), len(ngrams)), 1 / self.alphabet_size)
        hashes, unique_idx, ids = np.unique(
            hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[unique_idx, :-1]), return_inverse=True
        )
        interpolated = [
            model.mass.get(hashes, 0)
            + model.backoff.get(contexts, 1)[context_ids] * lower_order_probs
            for model, lower_order_probs in zip(
                self.models.values(), self.probabilities(ngrams[unique_idx, 1:])
            )
        ]
        return np.stack(interpolated)[:, ids]

    def scan(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield each text's best language, bits per character, margin over the runner-up in bits, and character count.

        All four are None if the text has no letters or there are no models. Ties go to the language that sorts first.
        """
        strings = [
            text if any(map(str.isalpha, text)) else ""
            for text in texts.fill_null("").to_pylist()
        ]
        bits = np.zeros((len(self.models), len(strings)))
        char_counts = np.zeros(len(strings), np.int64)
        for ngrams, ids, text_idx in (
            _iter_distinct_ngrams(strings, self.order) if self.models else ()
        ):
            text_starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
            # Round to multiples of 2**-16 so the sums are exact and independent of how texts are batched.
            costs = np.rint(-np.log2(self.probabilities(ngrams)) * 2**16) / 2**16
            bits[:, text_idx[text_starts]] += [
                np.add.reduceat(cost.take(ids), text_starts) for cost in costs
            ]
            char_counts[text_idx[text_starts]] += np.diff(text_starts, append=len(ids))

        for n_chars, totals in zip(char_counts.tolist(), bits.T.tolist()):
            if n_chars:
                (min_bits, language), *others = sorted(zip(totals, self.models))
                yield language, min_bits / n_chars, (
                    others[0][0] - min_bits if others else 0.0
                ), n_chars
            else:
                yield None, None, None, None
