"""List and read a directory tree on executors. Paths in batches are relative to the root directory."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

from vulnsift.tasks.batches import to_record_batches
from vulnsift.tasks.json_parts import split_document

ENTRY_COLUMNS = "file_path STRING, is_folder BOOLEAN, byte_size BIGINT"
FILE_COLUMNS = "file_path STRING, content BINARY"
PART_COLUMNS = "file_path STRING, first_position INT, content BINARY"
_ENTRY_SCHEMA = pa.schema(
    [("file_path", pa.string()), ("is_folder", pa.bool_()), ("byte_size", pa.int64())]
)
_FILE_SCHEMA = pa.schema([("file_path", pa.string()), ("content", pa.binary())])
_PART_SCHEMA = _FILE_SCHEMA.insert(1, pa.field("first_position", pa.int32()))


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), re.sub(r"\Afile:/+", "/", location)
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))


def open_folders(
    root: str, recursive: bool, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each directory entry into its contents. File entries pass through unchanged."""
    fs, base_path = resolve_filesystem(root)

    def expand_entry(entry: dict) -> list[tuple[str, bool, int | None]]:
        if not entry["is_folder"]:
            return [(entry["file_path"], False, entry["byte_size"])]
        dir_path = f"{base_path}/{entry['file_path']}".rstrip("/")
        file_infos = fs.get_file_info(
            FileSelector(dir_path, allow_not_found=True, recursive=recursive)
        )
        return [
            (
                info.path[len(base_path) + 1 :],
                info.type == FileType.Directory,
                info.size,
            )
            for info in file_infos
        ]

    rows = (
        row
        for batch in entries
        for entry in batch.to_pylist()
        for row in expand_entry(entry)
    )
    return to_record_batches(rows, _ENTRY_SCHEMA)


def read_files(
    root: str, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the raw bytes of each listed file."""
    fs, base_path = resolve_filesystem(root)

    def read_bytes(path: str) -> bytes:
        with fs.open_input_file(f"{base_path}/{path}") as stream:
            return stream.read()

    rows = (
        (path, read_bytes(path))
        for batch in entries
        for path in batch["file_path"].to_pylist()
    )
    return to_record_batches(rows, _FILE_SCHEMA)


def read_json_parts(
    root: str, field: str | None, part_bytes: int, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream each listed file through `split_document`."""
    fs, base_path = resolve_filesystem(root)

    def read_parts(path: str) -> Iterator[tuple[int, bytes]]:
        with fs.open_input_file(f"{base_path}/{path}") as stream:
            yield from split_document(
                iter(lambda: stream.read(part_bytes), b""), field, part_bytes
            )

    rows = (
        (path, *part)
        for batch in entries
        for path in batch["file_path"].to_pylist()
        for part in read_parts(path)
    )
    return to_record_batches(rows, _PART_SCHEMA)
