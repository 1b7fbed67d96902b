"""Hash keys for the normalized lines of documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vulnsift.llm.tasks.texts import iter_text_slices


def keyed_lines(
    min_length: int, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, text_hash, line, key, check)`` for each line whose stripped length is at least ``min_length``.

    ``key`` and ``check`` are the two halves of a 128-bit hash of the stripped, ASCII-lowercased line.
    """
    for chunk in (
        batch[rows] for batch in docs for rows in iter_text_slices(batch["text"])
    ):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"].fill_null("")), "\n")
        stripped = pc.ascii_trim_whitespace(lines.flatten())
        line_idx = np.flatnonzero(pc.utf8_length(stripped).to_numpy() >= min_length)
        line_bytes = (
            stripped.take(line_idx)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        keys, checks = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, line_bytes)), "<i8")
            .reshape(-1, 2)
            .T
        )
        doc_idx = lines.value_parent_indices().to_numpy()[line_idx]
        line_cols = dict(
            line=(line_idx - lines.offsets.to_numpy()[doc_idx]).astype(np.int32),
            key=keys,
            check=checks,
        )
        yield pa.record_batch(
            {name: chunk[name].take(doc_idx) for name in ("doc_id", "text_hash")}
            | line_cols
        )
