"""Encoding texts as little-endian uint32 token ids, and splitting the sequences into bounded-length pieces."""

import json
import os
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vulnsift.llm.tasks.texts import (
    strings_from_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
    iter_text_slices,
)

ID = np.dtype("<u4")
_MAX_CACHE_SIZE = 500_000

_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# UTF-8 lead bytes that cannot start whitespace. Excludes the lead bytes of U+0085, U+00A0, U+1680, U+2000 and U+3000.
_NON_SPACE_LEAD_BYTE = np.array(
    [
        0x20 < value < 0x7F or 0xC3 <= value <= 0xE0 or value > 0xE3
        for value in range(256)
    ]
)


def _uses_byte_level_pretokenizer(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _find_fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, so fragments can be encoded independently.

    Splits occur at the end of a run of ASCII letters and at the last whitespace before a word. A space stays attached
    to the word, while a newline becomes its own fragment.
    """
    within_text = np.ones(len(data) + 1, bool)
    within_text[text_offsets] = False
    left, right = data[:-1], data[1:]
    is_letter = _LETTER.take(data)
    starts_word = _NON_SPACE_LEAD_BYTE.take(right) & within_text[1:-1]
    ends_line = (left == 0x0A) & starts_word

    is_boundary = ~within_text
    is_boundary[1:-1] |= (is_letter[:-1] & ~is_letter[1:] & (right < 0x80)) | ends_line
    is_boundary[:-2] |= ((left == 0x20) & starts_word) | ends_line
    return np.flatnonzero(is_boundary)


class Encoder:
    """A tokenizer that adds no special tokens and encodes special-token strings in the input as ordinary text.

    Most words in a corpus are repeats. With a byte-level BPE, each distinct fragment is encoded once and cached, which
    produces the same ids several times faster. Each worker reuses its encoder across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = self._known_ids = pa.array([], pa.large_binary())
        self._token_bytes = None
        if _uses_byte_level_pretokenizer(tokenizer_json):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, fragments: list[str]) -> np.ndarray:
        self._tokenizer.encode_special_tokens = True
        (encoding,) = self._tokenizer.encode_batch_fast(
            [fragments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID)

    def _learn(self, fragments: pa.Array) -> None:
        encoded = []
        for batch in batched(fragments.to_numpy(zero_copy_only=False), 256):
            ids = self._ids([fragment.decode() for fragment in batch])
            offsets = (
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]),
                    lengths_to_offsets(list(map(len, batch))),
                )
                * ID.itemsize
            )
            encoded.append(
                pa.Array.from_buffers(
                    pa.large_binary(),
                    len(batch),
                    [None, *map(pa.py_buffer, (offsets, ids))],
                )
            )
        self._known = pa.concat_arrays([self._known, fragments])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])

    def _fragment_ids(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments, encoding any cache misses.

        When the cache is full, the newest entries are evicted, since common words tend to be cached first.
        """
        if len(self._known) > _MAX_CACHE_SIZE:
            retained = slice(_MAX_CACHE_SIZE * 3 // 4)
            self._known, self._known_ids = (
                self._known[retained],
                self._known_ids[retained],
            )
        fragment_idx = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_idx = np.full(len(fragments), -1)
        cache_idx[fragment_idx[fragment_idx >= 0]] = np.flatnonzero(fragment_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._learn(fragments.take(misses))
        return self._known_ids.take(cache_idx)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self._token_bytes is None:
            return [self._ids([text or ""]).tobytes() for text in texts.to_pylist()]
        data, text_offsets = flatten_to_bytes(texts)
        offsets = _find_fragment_offsets(data, text_offsets)
        fragments = (
            strings_from_bytes(data, offsets)
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        ids, id_offsets = flatten_to_bytes(
            self._fragment_ids(fragments.dictionary).take(fragments.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(
                id_offsets[np.searchsorted(offsets, text_offsets)]
            )
        ]


def encode_pieces(
    encoder: Encoder, max_length: int, eos_id: int, docs: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Tokenize and split each ``(doc_id, text)``, yielding ``(doc_id, piece, start, length, ids)`` per piece."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    eos_bytes = np.array(eos_id, ID).tobytes()
    for chunk in (
        batch[rows] for batch in docs for rows in iter_text_slices(batch["text"])
    ):
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            ids += eos_bytes
            ends = reversed(range(len(ids) // ID.itemsize, 0, -max_length))
            for piece, (start, end) in enumerate(pairwise([0, *ends])):
                yield doc_id, piece, start, end - start, ids[
                    start * ID.itemsize : end * ID.itemsize
                ]
