"""Read and write WARC 1.1 files in which each record is a separate gzip member."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

from vulnsift.llm.tasks.texts import iter_text_slices, iter_sorted_groups
from vulnsift.tasks.files import resolve_filesystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI by RFC 3986.
_URI_CHARACTERS = "-._~:/?#[]@!$&'()*+,;=%"
# Fixed gzip header with no timestamp or OS identifier, so identical records compress to identical bytes.
_GZIP_HEADER = bytes([0x1F, 0x8B, 8, 0, 0, 0, 0, 0, 0, 0xFF])
_BLANK_LINE = b"\r\n\r\n"


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, _URI_CHARACTERS) if url else "about:blank"


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    """Build a gzipped WARC record, adding the block digest and length headers and omitting headers set to None."""
    headers = headers | {
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return _GZIP_HEADER + zlib.compress(record, wbits=31)[len(_GZIP_HEADER) :]


def _build_page_member(
    page: dict, duplicate_index: int, revisit: dict | None, date: str
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _make_record_id(page["sort_key"], duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_sha1_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(revisit["original_key"], 0),
            "WARC-Refers-To-Target-URI": _encode_target_uri(revisit["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}"
    return _build_gzip_member(
        headers,
        http_headers.encode() + _BLANK_LINE + (b"" if revisit else page["payload"]),
    )


def _iter_page_members(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[str, bytes]]:
    """Yield each page's URL and gzipped record. Marker rows, which have an ``original_key``, flag pages as revisits."""
    rows = (
        row
        for batch in batches
        for span in iter_text_slices(batch["payload"])
        for row in batch[span].to_pylist()
    )
    for _, group in groupby(rows, lambda row: row["sort_key"]):
        revisit, duplicate_counter = None, count()
        for row in group:
            if row["original_key"] is None:
                yield _encode_target_uri(row["url"]), _build_page_member(
                    row, next(duplicate_counter), revisit, date
                )
            else:
                revisit = row


def _build_warcinfo_member(stem: str, first_member: bytes, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(stem, hashlib.sha1(first_member).hexdigest()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: vulnsift\r\nformat: WARC File Format 1.1\r\n"
    )


def write_shards(
    location: str, date: str, max_file_bytes: int, pages: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Write sorted pages to WARC files and yield one manifest row per file.

    Each file is written to a unique hidden path and renamed once complete. The final name includes a content digest,
    so task retries are idempotent.
    """
    fs, base_path = resolve_filesystem(location)
    for shard, batches in iter_sorted_groups(pages, "shard"):
        members = _iter_page_members(batches, date)
        (url, member), file_index = next(members), 0
        while member:
            stem = f"pages-{shard:05}-{file_index:05}"
            temp_path = f"{base_path}/.{uuid.uuid4().hex}.open"
            warcinfo = _build_warcinfo_member(stem, member, date)
            digest = hashlib.sha256(warcinfo)
            n_bytes = len(warcinfo)
            n_records = 0
            first_url = url
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                stream.write(warcinfo)
                while member and (
                    not n_records or n_bytes + len(member) <= max_file_bytes
                ):
                    stream.write(member)
                    digest.update(member)
                    n_bytes, n_records, last_url = (
                        n_bytes + len(member),
                        n_records + 1,
                        url,
                    )
                    url, member = next(members, (None, None))
            file_name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
            fs.move(temp_path, f"{base_path}/{file_name}")
            yield file_name, n_records, n_bytes, digest.hexdigest(), first_url, last_url
            file_index += 1


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in an uncompressed stream. Header names are lowercased."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not open with the WARC version")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != _BLANK_LINE or headers[
            "warc-block-digest"
        ] != _format_sha1_digest(hashlib.sha1(block).digest()):
            raise ValueError(
                f"record {headers['warc-record-id']} does not match its length and digest"
            )
        yield headers, block


def read_files(location: str, manifest: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Stream pages from the files listed in the manifest, one record at a time."""
    fs, base_path = resolve_filesystem(location)
    for entry in (row for batch in manifest for row in batch.to_pylist()):
        n_records = 0
        with fs.open_input_stream(
            f"{base_path}/{entry['file']}", compression=None
        ) as raw, gzip.open(raw) as stream:
            for headers, block in _parse_records(stream):
                if (record_type := headers["warc-type"]) != "warcinfo":
                    n_records += 1
                    yield (
                        (
                            int(headers["warc-page-id"])
                            if "warc-page-id" in headers
                            else None
                        ),
                        headers["warc-target-uri"],
                        record_type,
                        headers["warc-record-id"],
                        headers.get("warc-refers-to"),
                        (
                            block.partition(_BLANK_LINE)[2]
                            if record_type == "response"
                            else None
                        ),
                    )
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} holds {n_records} pages, and not {entry['n_records']}"
            )
