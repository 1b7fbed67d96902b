"""Per-label document frequencies of words, and maximal scoring segments of texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vulnsift.llm.tasks.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    lengths_to_offsets,
    iter_text_slices,
    sorted_distinct,
    split_words,
)

# Words are also looked up by stem (a prefix plus this marker), so unseen forms of a known stem still match.
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARKER = "*"

# Scores are summed as fixed-point integers (thousandths), so totals do not depend on how texts are batched.
_SCORE_SCALE = 1000


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts, ALPHANUMERIC)
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return words._replace(
        vocabulary=lowercased.dictionary, ids=lowercased.indices.to_numpy()[words.ids]
    )


def count_words(docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequencies ``(word, n_toxic, n_clean)`` for each chunk of ``(text, is_toxic)`` rows."""
    for chunk in (
        batch[rows] for batch in docs for rows in iter_text_slices(batch["text"])
    ):
        words = _split_normalized_words(chunk["text"])
        doc_idx = np.repeat(np.arange(len(chunk)), np.diff(words.bounds))
        ids, doc_idx = np.divmod(
            sorted_distinct(words.ids * np.int64(len(chunk)) + doc_idx), len(chunk)
        )
        is_toxic = chunk["is_toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        n_toxic, n_clean = (
            np.bincount(ids[mask], minlength=len(words.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            dict(
                word=words.vocabulary.cast(pa.string()),
                n_toxic=n_toxic,
                n_clean=n_clean,
            )
        )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return ``(start, end, total)`` for all maximal scoring segments, in linear time (Ruzzo and Tompa, 1999).

    Scores must be integers. Each candidate stores the prefix sums at its start and end, and the index of the nearest
    earlier candidate with a lower starting sum.
    """
    cumsum = lengths_to_offsets(scores)
    positive = np.flatnonzero(scores > 0)
    candidates = []
    for start, start_sum, end_sum in zip(
        positive.tolist(), cumsum[positive].tolist(), cumsum[positive + 1].tolist()
    ):
        end, prev_idx = start + 1, len(candidates) - 1
        while prev_idx >= 0:
            prev_start, _, prev_start_sum, prev_end_sum, prev_link = candidates[
                prev_idx
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del candidates[prev_idx:]
            prev_idx = prev_link
        candidates.append((start, end, start_sum, end_sum, prev_idx))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in candidates
    ]


class Lexicon:
    """Log-odds of indicative words and stems, in one or more variants. Other words incur a ``word_cost`` penalty."""

    def __init__(self, terms: pa.Array, log_odds: np.ndarray, word_cost: float):
        self._terms = terms
        default_row = np.zeros((1, log_odds.shape[1]))
        scores = np.concatenate([log_odds, default_row])
        self._scores = np.rint(
            np.where(scores > 0, scores, -word_cost) * _SCORE_SCALE
        ).astype(np.int64)

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word as the maximum over the word itself and its stems."""
        words = vocabulary.cast(pa.string())
        stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
        forms = [
            words,
            *(pc.binary_join_element_wise(stem, STEM_MARKER, "") for stem in stems),
        ]
        rows = [
            pc.index_in(form, self._terms).fill_null(-1).to_numpy() for form in forms
        ]
        n_characters = pc.utf8_length(words).to_numpy()
        rows[1:] = (
            np.where(n_characters >= length, row, -1)
            for length, row in zip(STEM_LENGTHS, rows[1:])
        )
        return np.maximum.reduce([self._scores[row] for row in rows])

    def scan(self, texts: pa.Array, variants: pa.Array) -> Iterator[tuple]:
        """Yield each text's word count and its maximal segments as ``(start, end, log_odds)``, in code points."""
        words = _split_normalized_words(texts)
        scores = self._word_scores(words.vocabulary)[
            words.ids, np.repeat(variants.to_numpy(), np.diff(words.bounds))
        ]
        n_positive = np.diff(
            np.searchsorted(np.flatnonzero(scores > 0), words.bounds)
        ).tolist()
        for text_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            segments = (
                find_maximal_segments(scores[start:end]) if n_positive[text_idx] else []
            )
            spans = words.character_spans(
                text_idx, [segment[:2] for segment in segments]
            )
            yield end - start, [
                (*span, total / _SCORE_SCALE)
                for span, (_, _, total) in zip(spans, segments)
            ]
