"""Match documents against benchmark items using a word-level generalised suffix automaton."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vulnsift.llm.tasks.texts import ALPHANUMERIC, TokenizedTexts, split_words


class SuffixAutomaton:
    """Accepts every substring of the token sequences, using at most two states per token (Blumer et al.).

    A state represents the substrings that share a set of end positions. The longest has ``length`` tokens, and
    ``link`` is the suffix link: the state of its longest suffix with more end positions.
    """

    def __init__(self, sequences: Iterable[list[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for tokens in sequences:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._new_state({}, 0, self.length[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def matches(
        self, tokens: Iterable[int], max_length: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, capped at ``max_length``."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if state := transitions[state].get(token, 0):
                if match_length < max_length:
                    match_length += 1
                elif length[link[state]] == match_length:
                    state = link[state]
            yield state, match_length


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def window_size(n_words: int, window: int, item_coverage: float) -> int:
    """Return the number of consecutive words required to match an item of ``n_words`` words."""
    return min(window, math.ceil(item_coverage * n_words))


class ItemMatcher:
    """Matches texts against benchmark items using a suffix automaton, with the items' windows indexed by state."""

    def __init__(
        self,
        item_ids: list[str | None],
        texts: pa.Array,
        window: int,
        item_coverage: float,
    ):
        words = split_words(texts, ALPHANUMERIC)
        items = [tokens.tolist() for tokens in np.split(words.ids, words.bounds[1:-1])]
        self._vocabulary = words.vocabulary
        self._automaton = automaton = SuffixAutomaton(items)

        self._windows: dict[int, dict[int, set]] = {}
        self._shortest = window
        for item_id, tokens in zip(item_ids, items):
            size = window_size(len(tokens), window, item_coverage)
            for state, match_length in automaton.matches(tokens, size):
                if match_length == size:
                    self._windows.setdefault(state, {}).setdefault(size, set()).add(
                        item_id
                    )
                    self._shortest = min(self._shortest, size)

        # Map each state to the nearest state with a window on its suffix link chain (itself included), or 0 if none.
        self._nearest = [0] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            self._nearest[state] = (
                state
                if state in self._windows
                else self._nearest[automaton.link[state]]
            )

    def _known_runs(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield ``(text index, word offset, tokens)`` for each in-vocabulary run long enough to contain a window.

        Out-of-vocabulary words reset the automaton to its initial state, so everything else can be skipped.
        """
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        is_boundary = np.zeros(len(tokens) + 1, bool)
        is_boundary[1:-1] = (tokens[1:] < 0) | (tokens[:-1] < 0)
        is_boundary[words.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        run_indices = np.flatnonzero(
            (np.diff(boundaries) >= self._shortest) & (tokens[boundaries[:-1]] >= 0)
        )
        starts = boundaries[run_indices]
        ends = boundaries[run_indices + 1]
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        for text_idx, offset, start, end in zip(
            text_indices.tolist(),
            (starts - words.bounds[text_indices]).tolist(),
            starts,
            ends,
        ):
            yield text_idx, offset, tokens[start:end].tolist()

    def _find(
        self, words: TokenizedTexts
    ) -> tuple[dict[int, list], dict[int, set], dict[int, int]]:
        """Return, by text index, the matched word ranges, their windows, and the longest match containing a window."""
        hits = defaultdict(list)
        windows = defaultdict(set)
        longest_match = defaultdict(int)
        for text_idx, offset, tokens in self._known_runs(words):
            for end, (state, match_length) in enumerate(
                self._automaton.matches(tokens), offset + 1
            ):
                while state := self._nearest[state]:
                    for size in self._windows[state]:
                        if size <= match_length:
                            hits[text_idx].append((end - size, end))
                            windows[text_idx].add((state, size))
                            longest_match[text_idx] = max(
                                longest_match[text_idx], match_length
                            )
                    state = self._automaton.link[state]
        return hits, windows, longest_match

    def _rejoining(
        self, words: TokenizedTexts, hits: list[list[tuple[int, int]]]
    ) -> set[int]:
        """Return the indices of texts where removing the matched words would create a new match."""
        keep_mask = np.repeat(list(map(bool, hits)), np.diff(words.bounds))
        for offset, spans in zip(words.bounds, hits):
            for start, end in spans:
                keep_mask[offset + start : offset + end] = False
        remaining = np.flatnonzero(keep_mask)
        return set(
            self._find(
                words._replace(
                    ids=words.ids[remaining],
                    bounds=np.searchsorted(remaining, words.bounds),
                )
            )[0]
        )

    def scan(self, texts: pa.Array, previous_spans: pa.Array) -> Iterator[tuple]:
        """Yield each text's word count, longest match length, spans, matched item ids and rematch flag.

        Spans are merged with ``previous_spans``. The flag is true if removing them would create a new match.
        """
        words = split_words(texts, ALPHANUMERIC)
        new_hits, windows, longest_match = self._find(words)
        hits = [
            _merge_spans(
                new_hits[text_idx]
                + [(span["first_word"], span["end_word"]) for span in previous or ()]
            )
            for text_idx, previous in enumerate(previous_spans.to_pylist())
        ]
        rematch_indices = self._rejoining(words, hits)
        for text_idx, (n_words, word_spans) in enumerate(
            zip(np.diff(words.bounds).tolist(), hits)
        ):
            spans = [
                (*char_span, *word_span)
                for char_span, word_span in zip(
                    words.character_spans(text_idx, word_spans), word_spans
                )
            ]
            item_ids = set().union(
                *(self._windows[state][size] for state, size in windows[text_idx])
            )
            yield n_words, longest_match[text_idx], spans, list(
                item_ids - {None}
            ), text_idx in rematch_indices
