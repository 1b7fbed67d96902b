"""Convert rows to Arrow record batches of bounded size."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_BYTES = 8 << 20
_ROW_BYTES = 200


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch rows by estimated byte size rather than row count, since a single row may contain an entire file."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
