"""Zip extraction and gzip validation, for which Spark has no built-in functions."""

import gzip
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa

from vulnsift.tasks.batches import to_record_batches

MEMBER_COLUMNS = "file_path STRING, content BINARY, zip_problem STRING, payload BINARY"
_MEMBER_SCHEMA = pa.schema(
    dict(
        file_path=pa.string(),
        content=pa.binary(),
        zip_problem=pa.string(),
        payload=pa.binary(),
    )
)

# Each member becomes a single value, and the JVM cannot parse larger ones. An archive whose member exceeds this
# limit is reported as unreadable.
MAX_MEMBER_BYTES = 1 << 30

# Exceptions raised by the archive modules and their decompressors on corrupt, encrypted or unsupported input.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    MemoryError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _read_member(archive: bytes, member: str) -> tuple[str | None, bytes | None]:
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
            if (declared_size := zip_file.getinfo(member).file_size) > MAX_MEMBER_BYTES:
                return "bad_zip", None
            # Bound the read so that a member that understates its size (a zip bomb) is not fully decompressed.
            with zip_file.open(member) as stream:
                return None, stream.read(declared_size + 1)
    except KeyError:
        return "no_member", None
    except _DAMAGE:
        return "bad_zip", None


def extract_member(
    member: str, archives: Iterator[pa.RecordBatch], keep_content: bool = False
) -> Iterator[pa.RecordBatch]:
    """Extract the named member from each ``(file_path, content)`` row, adding its bytes or the failure reason.

    Spark cannot prune columns returned from Python, so ``content`` is null unless ``keep_content`` is set.
    """
    rows = (
        (path, content if keep_content else None, *_read_member(content, member))
        for batch in archives
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["content"].to_pylist()
        )
    )
    return to_record_batches(rows, _MEMBER_SCHEMA)


def _is_valid_gzip(content: bytes) -> bool:
    try:
        with gzip.open(io.BytesIO(content)) as gzip_file:
            while gzip_file.read(1 << 20):
                pass
    except _DAMAGE:
        return False
    return True


def damaged_gzip_paths(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``path`` of each ``(path, content)`` row that cannot be fully decompressed."""
    for batch in files:
        is_corrupt = pa.array(
            (not _is_valid_gzip(content.as_py()) for content in batch["content"]),
            pa.bool_(),
        )
        yield batch.select(["path"]).filter(is_corrupt)
