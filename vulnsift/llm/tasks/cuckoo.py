"""A vectorized cuckoo filter (Fan et al.) for 64-bit keys, with per-shard build, update and probe tasks."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from vulnsift.llm.tasks.texts import iter_sorted_groups

_SLOTS_PER_BUCKET = 4
_FINGERPRINT = np.dtype("<u2")
_MAX_LOAD = 0.9
_MAX_KICKS = 500


class CuckooFilter:
    """An approximate set that supports deletion, with no false negatives and about 1 in 10,000 false positives.

    Each key is stored as a 16-bit fingerprint in one of two buckets. Either bucket index can be computed from the
    other index and the fingerprint.
    """

    def __init__(self, content: bytes):
        self._table = (
            np.frombuffer(content, _FINGERPRINT).reshape(-1, _SLOTS_PER_BUCKET).copy()
        )
        self._mask = len(self._table) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from the keys with a load factor of at most 0.5."""
        min_bucket_bits = (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        for bucket_bits in range(min_bucket_bits, min_bucket_bits + 4):
            if (
                cuckoo_filter := cls(
                    bytes(_SLOTS_PER_BUCKET * _FINGERPRINT.itemsize << bucket_bits)
                )
            ).insert(keys):
                return cuckoo_filter
        raise ValueError(f"over {2 * _SLOTS_PER_BUCKET} of the keys are equal")

    def __bytes__(self) -> bytes:
        return self._table.tobytes()

    def _located(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's primary bucket and fingerprint. Fingerprints are nonzero because 0 marks an empty slot."""
        return keys & self._mask, np.maximum(keys >> 48 & 0xFFFF, 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ fingerprints * 0x5BD1E995) & self._mask

    def _swap(
        self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace one occurrence of ``old`` with ``new`` in each bucket. Return a mask of the failed replacements."""
        failed = np.zeros(len(buckets), bool)
        pending = np.arange(len(buckets))
        while len(pending):
            _, first_idx = np.unique(buckets[pending], return_index=True)
            current = pending[first_idx]
            pending = np.delete(pending, first_idx)
            matches = self._table[buckets[current]] == old[current, None]
            found = matches.any(axis=1)
            self._table[buckets[current[found]], matches[found].argmax(axis=1)] = new[
                current[found]
            ]
            failed[current[~found]] = True
        return failed

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fps = self._located(keys)
        in_primary, in_alternate = (
            self._table[idx] == fps[:, None]
            for idx in (buckets, self._other(buckets, fps))
        )
        return (in_primary | in_alternate).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if they do not fit, in which case the filter must be discarded."""
        if np.count_nonzero(self._table) + len(keys) > _MAX_LOAD * self._table.size:
            return False
        buckets, fps = self._located(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            failed = self._swap(buckets, np.zeros_like(fps), fps)
            buckets, fps = buckets[failed], fps[failed]
            if not len(buckets):
                return True
            full_buckets, first_idx = np.unique(buckets, return_index=True)
            slots = rng.integers(_SLOTS_PER_BUCKET, size=len(full_buckets))
            fps[first_idx], self._table[full_buckets, slots] = (
                self._table[full_buckets, slots],
                fps[first_idx],
            )
            buckets = self._other(buckets, fps)
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys, which must have been inserted previously."""
        buckets, fps = self._located(keys)
        not_in_primary = self._swap(buckets, fps, np.zeros_like(fps))
        buckets = buckets[not_in_primary]
        fps = fps[not_in_primary]
        self._swap(self._other(buckets, fps), fps, np.zeros_like(fps))


def _iter_shard_filters(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, CuckooFilter | None, Iterator]]:
    """Yield ``(shard, filter, key batches)``, loading the filter from the first row's ``content`` if present."""
    for shard, batches in iter_sorted_groups(rows, "shard"):
        first_batch = next(batches)
        if content := first_batch["content"][0].as_py():
            yield shard, CuckooFilter(content), chain([first_batch[1:]], batches)
        else:
            yield shard, None, chain([first_batch], batches)


def build_filters(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Build a filter from each shard's ``key`` column and yield ``(shard, content)``."""
    for shard, batches in iter_sorted_groups(rows, "shard"):
        yield shard, bytes(
            CuckooFilter.of(
                np.concatenate([batch["key"].to_numpy() for batch in batches])
            )
        )


def update_filters(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes | None]]:
    """Insert keys flagged ``is_added`` and delete the rest. Content is None for shards that must be rebuilt."""
    for shard, shard_filter, batches in _iter_shard_filters(rows):
        is_valid = shard_filter is not None
        for batch in batches:
            if is_valid:
                keys = batch["key"].to_numpy()
                is_added = batch["is_added"].to_numpy(zero_copy_only=False)
                shard_filter.delete(keys[~is_added])
                is_valid = shard_filter.insert(keys[is_added])
        yield shard, bytes(shard_filter) if is_valid else None


def probe_filters(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(key, check)`` for rows whose key may be in their shard's filter."""
    for _, shard_filter, batches in _iter_shard_filters(rows):
        for batch in batches if shard_filter else ():
            yield batch.select(["key", "check"]).filter(
                shard_filter.contains(batch["key"].to_numpy())
            )
