"""Histogram-based top-k selection for a block of queries scored against a task's candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BIN_BITS = 8
_CELLS_PER_BATCH = 1 << 19


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``width``."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


class QueryBlock:
    """A block of queries, each with a search range known to contain its k-th best candidate.

    Candidates are sorted ascending by two unsigned keys: the score's distance from its upper bound, then the id's
    offset from the lowest id. A range has a lower bound ``low`` and an ``extent`` for each key. It is narrowed on the
    score key until a single score remains, and then on the id key to break ties.
    """

    def __init__(
        self,
        queries: pa.Table,
        k: int,
        max_candidate_norm: float,
        lowest_id: int,
        highest_id: int,
    ):
        vectors = queries["vector"].combine_chunks()
        self.ids = queries["vec_id"].to_numpy()
        self.vectors = _to_matrix(
            vectors, max(1, pc.max(vectors.value_lengths()).as_py())
        )
        self.lowest_id = np.int64(lowest_id)
        # The product of the norms bounds the inner product (Cauchy-Schwarz); the margin covers rounding error.
        self.bounds = (
            np.linalg.norm(self.vectors, axis=1) * max_candidate_norm * (1 + 1e-9)
        ).astype(np.int64) + 1

        self.k = k
        self.low = np.zeros((2, len(self.ids)), np.uint64)
        self.extent = np.zeros_like(self.low)
        self.extent[0], self.extent[1] = (
            2 * self.bounds.astype(np.uint64),
            highest_id - lowest_id,
        )
        self.needed = np.full(len(self.ids), k)
        self.open = np.arange(len(self.ids))

    def _scored(
        self, queries: np.ndarray, candidates: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        """Score candidates against the queries in chunks, yielding ``(ids, scores, score_keys, id_keys)``."""
        # Matrix multiplication is much faster in float64 than int64, and exact while all partial sums are below 2**53.
        dtype = np.float64 if self.bounds.max() < 2**53 else np.int64
        vectors = self.vectors[queries].astype(dtype)
        step = max(1, _CELLS_PER_BATCH // max(self.vectors.shape))
        for chunk in (
            batch[start : start + step]
            for batch in candidates
            for start in range(0, len(batch), step)
        ):
            ids = chunk["vec_id"].to_numpy()
            scores = (
                vectors @ _to_matrix(chunk["vector"], vectors.shape[1]).astype(dtype).T
            ).astype(np.int64)
            score_keys = (self.bounds[queries, None] - scores).view(np.uint64)
            yield ids, scores, score_keys, (ids - self.lowest_id).view(np.uint64)

    def _binning(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's active sort key (0 for score, 1 for id) and its bin width in bits."""
        keys = (self.extent[0, queries] == 0).astype(int)
        bits = [
            max(0, extent.bit_length() - BIN_BITS)
            for extent in self.extent[keys, queries].tolist()
        ]
        return keys, np.array(bits, np.uint64)

    def count(self, candidates: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the histogram ``(query, needed, bin, n_rows)`` over each open query's search range.

        Bins after the one where this task alone reaches the needed count cannot contain the k-th candidate, so they
        are omitted.
        """
        keys, bits = self._binning(self.open)
        low = self.low[:, self.open, None]
        extent = self.extent[:, self.open, None]
        counts = np.zeros((len(self.open), 1 << BIN_BITS), np.int64)
        for ids, _, score_keys, id_keys in self._scored(self.open, candidates):
            score_offsets = score_keys - low[0]
            id_offsets = id_keys - low[1]
            in_range = (
                (score_offsets <= extent[0])
                & (id_offsets <= extent[1])
                & (ids != self.ids[self.open, None])
            )
            bins = (
                np.where(keys[:, None], id_offsets, score_offsets) >> bits[:, None]
            ).view(np.int64)
            np.add.at(
                counts.ravel(),
                (bins + (np.arange(len(counts))[:, None] << BIN_BITS))[in_range],
                1,
            )
        rows, bins = np.nonzero(
            (counts > 0)
            & (counts.cumsum(axis=1) - counts < self.needed[self.open, None])
        )
        queries = self.open[rows]
        yield pa.record_batch(
            dict(
                query=queries,
                needed=self.needed[queries],
                bin=bins,
                n_rows=counts[rows, bins],
            )
        )

    def narrow(
        self,
        queries: np.ndarray,
        bins: np.ndarray,
        n_before: np.ndarray,
        n_in_bin: np.ndarray,
    ) -> None:
        """Narrow each search range to the bin that contains the k-th candidate.

        Queries absent from ``queries`` have fewer than k candidates in total. A query stays open while its range
        contains more than k surplus candidates and can still be subdivided.
        """
        keys, bits = self._binning(queries)
        offsets = bins.astype(np.uint64) << bits
        self.low[keys, queries] += offsets
        self.extent[keys, queries] = np.minimum(
            self.extent[keys, queries] - offsets, (np.uint64(1) << bits) - 1
        )
        self.needed[queries] -= n_before
        self.open = np.sort(
            queries[
                (n_in_bin > self.needed[queries] + self.k)
                & self.extent[:, queries].any(axis=0)
            ]
        )

    def select(self, candidates: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``(query, query_id, vec_id, score)`` for candidates ranked before or within each search range."""
        high = (self.low + self.extent)[:, :, None]
        for ids, scores, score_keys, id_keys in self._scored(
            np.arange(len(self.ids)), candidates
        ):
            within_cutoff = (score_keys < high[0]) | (
                (score_keys == high[0]) & (id_keys <= high[1])
            )
            queries, cols = np.nonzero(within_cutoff & (ids != self.ids[:, None]))
            selected = dict(
                query=queries,
                query_id=self.ids[queries],
                vec_id=ids[cols],
                score=scores[queries, cols],
            )
            yield pa.record_batch(selected)
