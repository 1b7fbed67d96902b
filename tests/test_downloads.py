"""Test reading feeds in their publishers' formats. All files, including the corrupt ones, are synthetic."""

import csv
import gzip
import io
from pathlib import Path

import pytest

from tests.builders import (
    RUN_DATE,
    V3_CRITICAL,
    as_bytes,
    column_by_key,
    cve,
    envelope,
    march,
    note,
    cve_record,
    zip_content,
)
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_stage_metrics
from vulnsift import EmptyFeedError
from vulnsift.plans import download_scans, evidence
from vulnsift.plans.daily_run import run_daily
from vulnsift.plans.feed_loads import require_non_empty, require_rows
from vulnsift.sources import downloads
from vulnsift.sources.file_tree import list_file_tree, read_file_tree


def write_files(root: Path, files: dict) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(as_bytes(content))
    return str(root)


def nvd_page(start_index: int, *entries: dict) -> dict:
    cvss = {
        "version": "3.1",
        "vectorString": V3_CRITICAL,
        "baseScore": 9.8,
        "attackVector": "NETWORK",
    }
    defaults = {"metrics": {"cvssMetricV31": [{"type": "Primary", "cvssData": cvss}]}}
    vulnerabilities = [{"cve": defaults | entry} for entry in entries]
    return {
        "startIndex": start_index,
        "totalResults": 9,
        "vulnerabilities": vulnerabilities,
    }


def probabilities(*lines: str) -> bytes:
    return gzip.compress(
        "\n".join(["#model_version:made-up", "cve,epss,percentile", *lines]).encode()
    )


DOWNLOADS = {
    "nvd/run_date=2025-03-07/fetch_id=2/a.json": nvd_page(
        0, {"id": cve(1), "vulnStatus": "Received"}
    ),
    "nvd/run_date=2025-03-07/fetch_id=10/a.json": nvd_page(
        4, {}, {"id": cve(1), "configurations": [{"nodes": []}]}
    ),
    "nvd/run_date=2025-03-07/fetch_id=10/cut.json": as_bytes(
        nvd_page(6, {"id": cve(9)})
    )[:-2],
    "mitre/2099/0xxx/deep/er/a.json": cve_record(
        cve(1), references=[{"url": "packetstorm.example/files/1"}]
    ),
    "mitre/2099/empty.json": b"",
    "mitre/root.json": cve_record(cve(9)),
    "kev/today.json": {
        "catalogVersion": "2025.03.07",
        "vulnerabilities": [
            {"cveID": cve(1), "knownRansomwareCampaignUse": "Known"},
            {"cveID": cve(1)},
        ],
    },
    "kev/trailing.json": '{"catalogVersion": "2025.03.07", "vulnerabilities": [{"cveID": "x"}]} and more',
    "epss/epss_scores-2025-03-06.csv.gz": probabilities(
        f"{cve(1)},0.7,0.9", f"{cve(1)},0.1,0.2"
    ),
    "epss/epss_scores-2025-03-07.csv.gz": probabilities(
        f"{cve(1)},0.2,0.3", f"{cve(9)},0.2,0.3"
    )[:-9],
    "epss/epss_scores-2025-03-01.csv.gz": b"an old file, which must not even be opened",
    "exploitdb/index.csv": f'id,description,codes\r\n1,"two\r\nlines, ""quoted""",{cve(1)}\r\n',
    "metasploit/a.json": envelope("a", {"module": {"references": [cve(1)]}}),
    "nuclei/b.json": envelope("b", {"ID": cve(1)}),
    f"github/2099/{cve(1)}.md": note(cve(1))["content"],
    f"github/drafts/{cve(9)}.md": note(cve(9))["content"],
    "project_zero/tree.json": {"tree": [{"path": f"{cve(1)}.md"}]},
    "vulncheck/list.zip": zip_content([{"cve": [cve(1)]}]),
}


def test_daily_run_reads_all_feed_formats(spark, tmp_path, warehouse):
    input_dir = write_files(tmp_path, DOWNLOADS)
    published = run_daily(
        spark, input_dir, warehouse.location, RUN_DATE, input_format="downloads"
    )
    (row,) = published.full.read().collect()
    assert (row.CVE_ID, row.Sum_of_Flagging_Sources, row.EPSS, row.temporal_score) == (
        cve(1),
        10,
        0.7,
        9.8,
    )
    assert (row.NVD_CPEs, row.NVD_baseScore, row.NVD_otherKeys) == (
        '[{"nodes":[]}]',
        9.8,
        {"attackVector": "NETWORK"},
    )
    corrupt_paths = column_by_key(warehouse.damaged_downloads(), "feed", "download")
    expected_names = {
        "nvd": "cut.json",
        "kev": "trailing.json",
        "epss": "epss_scores-2025-03-07.csv.gz",
    }
    assert {
        feed: Path(path).name for feed, path in corrupt_paths.items()
    } == expected_names


@pytest.mark.parametrize("feed", ["nvd", "exploitdb", "vulncheck"])
@pytest.mark.parametrize("leftover", ["readme.txt", None])
def test_feed_without_data_files_fails_run(spark, tmp_path, warehouse, feed, leftover):
    files = {
        name: content
        for name, content in DOWNLOADS.items()
        if not name.startswith(feed)
    }
    input_dir = write_files(
        tmp_path, files | ({f"{feed}/{leftover}": ""} if leftover else {})
    )
    with pytest.raises(EmptyFeedError, match=feed):
        run_daily(
            spark, input_dir, warehouse.location, RUN_DATE, input_format="downloads"
        )


def test_nvd_scan_preserves_entry_positions_within_fetch(spark, tmp_path):
    input_dir = write_files(tmp_path, DOWNLOADS)
    entries_df = download_scans.scan_nvd_pages(
        spark, f"{input_dir}/nvd", f"{input_dir}/damaged"
    )
    rows = entries_df.select("fetch_id", "page_position", "seq", "cve_id").collect()
    assert_same_rows(rows, [(2, 0, 0, cve(1)), (10, 0, 4, None), (10, 1, 5, cve(1))])
    assert spark.read.parquet(f"{input_dir}/damaged").count() == 1


def test_valid_and_corrupt_nvd_pages_are_scanned_once(spark, tmp_path):
    pages = [
        nvd_page(0, {"id": cve(1)}, {"id": cve(1)}, {"id": None}),
        nvd_page(3),
        "null",
        "{",
        b"\xff",
    ]
    files = {
        f"nvd/run_date=2025-03-07/fetch_id=1/{n}.json": content
        for n, content in enumerate([*pages, b""])
    }
    input_dir, rows = write_files(tmp_path, files), []

    def scan_pages() -> None:
        entries_df = download_scans.scan_nvd_pages(
            spark, f"{input_dir}/nvd", f"{input_dir}/damaged"
        )
        rows.extend(entries_df.select("seq", "cve_id").collect())

    assert sum(
        stage.inputRecords() for stage in collect_stage_metrics(spark, scan_pages)
    ) == len(pages)
    assert_same_rows(rows, [(0, cve(1)), (1, cve(1)), (2, None)])
    problems = [
        row.problem for row in spark.read.parquet(f"{input_dir}/damaged").collect()
    ]
    assert sorted(problems) == ["bad_json", "bad_utf8", "no_vulnerabilities"]


def test_parse_documents_handles_empty_input_and_unknown_size(spark, tmp_path):
    assert (
        downloads.parse_documents(
            downloads.list_documents(spark, str(tmp_path)), downloads.ENVELOPE_SCHEMA
        ).count()
        == 0
    )
    unknown_size_df = spark.createDataFrame(
        [(12, b'{"sha": "a"}')], "length BIGINT, content BINARY"
    )
    assert (
        downloads.parse_documents(unknown_size_df, downloads.ENVELOPE_SCHEMA)
        .first()
        .value.sha
        == "a"
    )


def test_documents_are_read_once_and_error_responses_are_reported(spark, tmp_path):
    files = DOWNLOADS | {"project_zero/error.json": {"message": "rate limit"}}
    feeds = downloads.Downloads(spark, write_files(tmp_path, files), RUN_DATE, RUN_DATE)
    write_files(tmp_path, dict.fromkeys(files, b""))
    expected_counts = {
        "nvd_entries": 3,
        "kev_entries": 2,
        "epss_scores": 2,
        "nuclei_blobs": 1,
        "project_zero_tree": 1,
    }
    assert {
        table: feeds.table(table).count() for table in expected_counts
    } == expected_counts
    assert [
        row.problem for row in feeds.unreadable_files()["project_zero"].collect()
    ] == ["no_tree"]


def test_previous_day_epss_is_not_parsed_when_current_day_has_rows(spark, tmp_path):
    files = {
        "epss/epss_scores-2025-03-06.csv.gz": probabilities(
            *(f"{cve(n)},0.7,0.9" for n in range(1000))
        ),
        "epss/epss_scores-2025-03-07.csv.gz": probabilities(f"{cve(1)},0.2,0.3"),
    }
    input_dir = write_files(tmp_path, DOWNLOADS | files)
    stages = collect_stage_metrics(
        spark, lambda: downloads.Downloads(spark, input_dir, RUN_DATE, RUN_DATE)
    )
    assert 0 < sum(stage.inputRecords() for stage in stages) < 1000


@pytest.mark.parametrize(
    ("fifth", "sixth", "scores", "n_damaged"),
    [
        (
            probabilities("a,0.5,0"),
            probabilities("a,0.6,0", "a,0.6,0", "b,,"),
            [0.6, 0.6, None],
            0,
        ),
        (probabilities("a,0.5,0"), probabilities(",0.6,0"), [], 0),
        (probabilities("a,0.5,0"), probabilities(), [0.5], 0),
        (probabilities("a,0.5,0"), b"", [0.5], 0),
        (probabilities("a,0.5,0"), b"no gzip", [0.5], 1),
        (b"no gzip", probabilities("a,0.6,0"), [0.6], 1),
        (b"no gzip", b"no gzip", [], 2),
    ],
    ids=[
        "repeats",
        "no id",
        "no lines",
        "no bytes",
        "damaged",
        "damaged before",
        "both damaged",
    ],
)
def test_first_run_date_falls_back_only_when_it_has_no_epss_rows(
    spark, tmp_path, fifth, sixth, scores, n_damaged
):
    content_by_day = {5: fifth, 6: sixth, 7: probabilities("a,0.7,0")}
    files = {
        f"epss/epss_scores-{march(day)}.csv.gz": content
        for day, content in content_by_day.items()
    }
    feeds = downloads.Downloads(
        spark, write_files(tmp_path, DOWNLOADS | files), march(6), march(7)
    )
    for day, expected in ((6, scores), (7, [0.7])):
        assert [
            row.EPSS
            for row in evidence.load_epss_lines(feeds, march(day))
            .orderBy("line_id")
            .collect()
        ] == expected
    assert feeds.unreadable_files()["epss"].count() == n_damaged


def test_valid_downloads_are_not_rescanned_for_corruption(spark, tmp_path):
    files = {
        name: content
        for name, content in DOWNLOADS.items()
        if not name.endswith(("cut.json", "07.csv.gz"))
    }
    unreadable = downloads.Downloads(
        spark, write_files(tmp_path, files), RUN_DATE, RUN_DATE
    ).unreadable_files()
    for feed in ("nvd", "epss", "metasploit", "nuclei", "project_zero"):
        assert (
            collect_stage_metrics(spark, unreadable[feed].collect)
            == unreadable[feed].collect()
            == []
        )


def test_run_dates_come_from_file_listing_even_with_corrupt_pages(
    spark, tmp_path, capsys
):
    pages = {
        "02-28": nvd_page(0, {}),
        "03-01": nvd_page(0),
        "03-02": "{",
        "03-03": "null",
        "03-04": b"",
        "03-08": nvd_page(0, {}),
    }
    files = {
        f"nvd/run_date=2025-{day}/fetch_id=1/a.json": content
        for day, content in pages.items()
    }
    feeds = downloads.Downloads(
        spark, write_files(tmp_path, DOWNLOADS | files), RUN_DATE, RUN_DATE
    )
    assert evidence.load_nvd_calendar(feeds).days == [
        march(1),
        march(2),
        march(3),
        march(7),
    ]
    assert sorted(row.problem for row in feeds.unreadable_files()["nvd"].collect()) == [
        "bad_json",
        "bad_json",
        "no_vulnerabilities",
    ]
    feeds.nvd_runs().explain()
    assert "Scan" not in capsys.readouterr().out


@pytest.mark.parametrize("files", [{}, {"empty.json": b"", "a/b.json": b"{}"}])
def test_file_tree_size_is_computed_during_listing(spark, tmp_path, files):
    root = write_files(tmp_path, files)
    assert (
        column_by_key(
            read_file_tree(spark, root, spread_levels=2), "file_path", "content"
        )
        == files
    )
    assert (
        len(
            collect_stage_metrics(
                spark, lambda: list_file_tree(spark, root, spread_levels=0)
            )
        )
        == 1
    )


def test_file_tree_partition_count_scales_with_input_size(spark, tmp_path):
    root = write_files(tmp_path, {f"{n}.json": b" " * 10**6 for n in range(10)})
    assert (
        read_file_tree(spark, root, bytes_per_task=10**5).rdd.getNumPartitions() >= 100
    )


def test_small_files_are_packed_into_few_partitions_per_core(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    root = write_files(
        tmp_path, {f"{n}.json": {"sha": str(n)} for n in range(200 * n_cores)}
    )
    documents_df = downloads.parse_documents(
        downloads.list_documents(spark, root), downloads.ENVELOPE_SCHEMA
    )
    for df in (documents_df, read_file_tree(spark, root, bytes_per_task=1 << 20)):
        assert n_cores <= df.rdd.getNumPartitions() <= 4 * n_cores
        assert df.count() == 200 * n_cores


def test_non_empty_check_avoids_full_scan(spark):
    df = spark.range(0, 8, numPartitions=8).filter(
        "assert_true(id = 0, 'read too far') IS NULL"
    )
    require_rows(notes=df)
    assert require_non_empty("notes", df) is df
    require_rows(notes=spark.range(0, 8, numPartitions=8).filter("id = 7"))


def test_tree_manifest_lists_matching_files_including_empty_files(spark, tmp_path):
    manifest = download_scans.build_tree_manifest(
        spark, write_files(tmp_path / "with space", DOWNLOADS)
    ).collect()
    expected_paths = [
        "mitre/2099/0xxx/deep/er/a.json",
        "mitre/2099/empty.json",
        f"github/2099/{cve(1)}.md",
        "vulncheck/list.zip",
    ]
    sizes = {f"{row.corpus}/{row.file_path}": row.byte_size for row in manifest}
    assert sizes == {path: len(as_bytes(DOWNLOADS[path])) for path in expected_paths}


def test_quoted_csv_fields_preserve_column_alignment(spark, tmp_path):
    buffer = io.StringIO()
    rows = [
        ("codes", "description", "exploit_id"),
        *((text, text, n) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    input_dir = write_files(tmp_path, {"index.csv": buffer.getvalue()})
    index_df = downloads.read_exploit_index(
        spark, input_dir, {"exploit_id": "BIGINT", "codes": "STRING"}
    )
    assert column_by_key(index_df, "exploit_id", "codes") == {
        n: text or None for n, text in enumerate(EDGE_CASE_TEXTS)
    }
