"""Tests for reading and writing WARC archives. All pages are synthetic."""

import gzip
import hashlib
import random
import zlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm import brute_force
from tests.llm.support import (
    read_shared_rows,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import assert_same_rows, shared_tables_dir
from vulnsift.llm import warc
from vulnsift.llm.queries import archived_pages
from vulnsift.llm.warc import read_warc, resolve_revisits, write_warc

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURED_AT = datetime(2025, 3, 7, 12)


def sample_pages() -> list[tuple]:
    rng = random.Random(1)
    bodies = (
        [" ".join(random_words(rng, rng.randint(1, 600))) for _ in range(150)]
        + ["é" * 500] * 100
        + ["x" * 999] * 3
    )
    bodies += [
        None,
        "",
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
        " ".join(random_words(rng, 300_000)),
    ]
    rng.shuffle(bodies)
    return [
        (n - 9, f"https://example.org/{rng.randrange(100)}", body)
        for n, body in enumerate(bodies)
    ]


def write_archives(pages_df, output_dir: Path) -> list:
    return sorted(
        write_warc(
            pages_df, str(output_dir), CAPTURED_AT, n_shards=5, max_file_bytes=20_000
        ).collect()
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[Path, list]:
    archive_dir = tmp_path_factory.mktemp("archive")
    return archive_dir, write_archives(
        with_clashing_columns(table(spark, sample_pages(), PAGES_SCHEMA)), archive_dir
    )


def test_all_payloads_round_trip(spark, archive):
    rows = resolve_revisits(
        read_warc(spark, str(archive[0])), payload="payload"
    ).collect()
    actual = [
        (
            row.page_id,
            len(row.payload),
            hashlib.sha1(row.payload).hexdigest(),
            row.record_type,
            row.refers_to,
        )
        for row in rows
    ]
    assert_same_rows(actual, brute_force.archive_records(sample_pages()))


def test_small_manifest_does_not_trigger_broadcast_of_records(spark, archive, capsys):
    resolve_revisits(read_warc(spark, str(archive[0]))).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_files_are_sorted_size_limited_and_match_manifest(archive):
    archive_dir, manifest = archive
    assert {path.name for path in archive_dir.iterdir()} == {
        "manifest",
        *(entry.file for entry in manifest),
    }
    assert len({entry.file[:11] for entry in manifest}) > 2
    urls = [url for entry in manifest for url in (entry.first_url, entry.last_url)]
    assert urls == sorted(urls)
    for entry in manifest:
        content = (archive_dir / entry.file).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry.n_bytes,
            entry.sha256,
        )
        assert entry.n_bytes <= 20_000 or entry.n_records == 1
        for _ in range(entry.n_records + 1):
            decompressor = zlib.decompressobj(wbits=31)
            headers, _, block = decompressor.decompress(content).partition(b"\r\n\r\n")
            assert headers.startswith(b"WARC/1.1\r\n") and headers.endswith(
                b"Content-Length: %d" % (len(block) - 4)
            )
            content = decompressor.unused_data
        assert content == b""


def test_shard_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 10_000)
    pages_df = table(
        spark,
        [(n, f"https://example.org/{n}", f"{n:400}") for n in range(200)],
        PAGES_SCHEMA,
    )
    assert write_warc(pages_df, str(tmp_path), CAPTURED_AT).count() == 20


def test_output_is_independent_of_row_order_and_partitioning(spark, archive, tmp_path):
    assert (
        write_archives(
            table(spark, sample_pages()[::-1], PAGES_SCHEMA).repartition(3), tmp_path
        )
        == archive[1]
    )


def test_archive_is_visible_only_after_commit(spark, tmp_path):
    # Simulate a partial file left by a lost executor.
    (tmp_path / "pages-00000-00000-0000000000000000.warc.gz").write_bytes(b"cut short")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert write_archives(table(spark, [], PAGES_SCHEMA), tmp_path) == []
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), tmp_path)


def test_handles_null_and_duplicate_ids_and_unsafe_urls(spark, tmp_path):
    body = "b" * 1000
    pages = [
        (None, None, body),
        (1, "http://é/\r\nWARC-Type: x", body),
        (2, "u", body),
        (2, "u", body),
        (1, "", None),
    ]
    write_archives(table(spark, pages, PAGES_SCHEMA), tmp_path)
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.select("record_id").distinct().count() == 5
    expected = [
        (None, "about:blank", "revisit", 2),
        (1, "http://%C3%A9/%0D%0AWARC-Type:%20x", "revisit", 2),
    ]
    expected += [
        (2, "u", "response", None),
        (2, "u", "response", None),
        (1, "about:blank", "response", None),
    ]
    assert_same_rows(resolve_revisits(records_df).collect(), expected)


def test_corrupted_payload_fails_digest_check(spark, tmp_path):
    (entry,) = write_archives(
        table(spark, [(1, "u", "genuine")], PAGES_SCHEMA), tmp_path
    )
    path = tmp_path / entry.file
    # Corrupt the payload so it no longer matches its digest.
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"genuine", b"altered")
        )
    )
    with pytest.raises(PythonException, match="digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_query_matches_brute_force(spark):
    expected = brute_force.archive_records(
        read_shared_rows("pages", "page_id", "url", "html")
    )
    assert_same_rows(
        archived_pages(spark, shared_tables_dir("sf0.01")).collect(), expected
    )
