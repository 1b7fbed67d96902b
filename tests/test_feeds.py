"""Tests for feed loading and quarantine. All corrupt downloads are synthetic."""

import pyarrow as pa
import pytest

from tests.builders import (
    RUN_DATE,
    column_by_key,
    cve,
    envelope,
    epss_line,
    file_row,
    create_table_df,
    kev_entry,
    march,
    note,
    minimal_feeds,
    zip_content,
)
from tests.support import assert_matches_sql, assert_same_rows
from vulnsift import EmptyFeedError
from vulnsift.operators import mentions
from vulnsift.plans import feed_loads
from vulnsift.queries.catalogue import feed_status
from vulnsift.queries.feeds import json_fault_locations
from vulnsift.queries.specs import render_spec
from vulnsift.queries.watchlist import watchlist_feed_records
from vulnsift.tasks import archives as archive_tasks


def collect_cve_ids(spark, feed: mentions.MentionFeed, rows: list[dict]) -> list[str]:
    mentions_df = mentions.extract_mentions(
        [feed.findings(create_table_df(spark, feed.table, rows))]
    )
    return sorted(row.CVE_ID for row in mentions_df.collect())


def test_kev_keeps_first_entry_per_cve_from_latest_catalogue(land):
    rows = [
        kev_entry(1, cve(1), march(1), "Known"),
        kev_entry(3, cve(2), march(6), "Unknown"),
        kev_entry(2, cve(2), march(6), "Known"),
        kev_entry(4, cve(3), march(6), "known"),
        kev_entry(5, cve(4), march(8), "Known"),
    ]
    kev_df = feed_loads.load_kev(land(kev_entries=rows), RUN_DATE)
    assert column_by_key(kev_df, "CVE_ID", "Ransomware_Affiliation") == {
        cve(2): 1,
        cve(3): 0,
    }


def test_epss_loads_only_the_latest_recent_file(land):
    feeds = land(
        epss_scores=[
            epss_line(1, cve(1), 0.5, march(4)),
            epss_line(2, cve(2), 0.5, march(5)),
        ]
    )
    for day in (march(5), march(6)):
        assert column_by_key(
            feed_loads.load_epss(feeds, day), "CVE_ID", "data_date"
        ) == {cve(2): march(5)}
    with pytest.raises(EmptyFeedError):
        feed_loads.load_epss(feeds, march(7))


def test_epss_threshold_is_inclusive_and_configurable(land):
    scores = {cve(1): 0.39999, cve(2): 0.4, cve(3): float("nan"), cve(4): None}
    lines = [
        epss_line(n, *line) for n, line in enumerate([*scores.items(), (cve(4), 0.9)])
    ]
    feeds = land(epss_scores=lines)
    for threshold, flagged_ids in {0.4: [cve(2)], 0.3: [cve(1), cve(2)]}.items():
        flags = column_by_key(
            feed_loads.load_epss(feeds, RUN_DATE, threshold),
            "CVE_ID",
            "EPSS_Above_Threshold",
        )
        assert flags == {cve_id: cve_id in flagged_ids for cve_id in scores}


def test_exploitdb_extracts_first_cve_id(spark):
    codes = [
        f"OSVDB-1;{cve(1)};{cve(2)}",
        "CVE-2099-12345678",
        "CVE-2099-123",
        cve(3).lower(),
        None,
    ]
    assert collect_cve_ids(
        spark, mentions.EXPLOITDB, [{"codes": code} for code in codes]
    ) == [cve(1), "CVE-2099-1234567"]


def test_project_zero_accepts_cve_id_without_sequence_number(spark):
    paths = ["2099/CVE-2099-notes.md", f"{cve(1)}/{cve(2)}.md", "", None]
    assert collect_cve_ids(
        spark, mentions.PROJECT_ZERO, [{"tree_path": path} for path in paths]
    ) == ["CVE-2099-", cve(1)]


def test_github_poc_scans_full_note_and_matches_only_its_own_cve(spark):
    rows = [
        note(cve(1)),
        note(cve(2)) | {"content": "#### GITHUB\r\n - " + "text\n" * 100_000 + cve(2)},
        note(cve(3)) | {"content": f"- {cve(3)}"},
        note(cve(4)) | {"content": f"#### Github\n- {cve(1)}\n- {cve(4)}"},
        note(cve(5))
        | {"content": f"#### Github\n- {cve(5)}\nNo PoCs found on GitHub currently."},
        note(cve(6)) | {"file_path": f"2099/old/{cve(6)}.md"},
    ]
    assert collect_cve_ids(spark, mentions.GITHUB_POC, rows) == [cve(1), cve(2)]


def test_malformed_line_is_reported_and_valid_lines_are_loaded(land, warehouse):
    blob = envelope(
        "mixed",
        f'{{"ID": "{cve(1)}"}}\r\n\n{{"ID": "cut\n{{"ID": 7}}\n{{"ID": "{cve(1)}"}}',
    )
    mentions_df = feed_loads.load_mentions(
        mentions.NUCLEI, land(nuclei_blobs=[blob, blob]), warehouse, RUN_DATE
    )
    assert_same_rows(mentions_df.collect(), [(cve(1), 1, 2)])
    assert warehouse.damaged_downloads().collect() == [
        ("nuclei", "mixed", "bad_json", 3, RUN_DATE)
    ]


def test_corrupt_download_reports_accumulate_across_feeds(land, warehouse):
    tables = minimal_feeds()
    tables["metasploit_blobs"].append(envelope("m", "{"))
    tables["nuclei_blobs"].append(envelope("n", "{\n{}\n7"))
    tables["vulncheck_archives"].append(file_row("v", b"no zip"))
    feeds = land(**tables)
    for feed in mentions.WRAPPED_FEEDS:
        feed_loads.load_mentions(feed, feeds, warehouse, RUN_DATE)
    reported = warehouse.damaged_downloads().select("download", "line_no").collect()
    assert_same_rows(reported, [("m", None), ("n", 1), ("n", 3), ("v", None)])


def test_duplicate_keys_with_type_mismatch_preserve_valid_elements(
    spark, land, warehouse
):
    blobs = [
        envelope(
            "m",
            '{"a":{"name":"x","name":"y","references":["CVE-1"]},"b":5,"c":{"references":["CVE-2"]}}',
        )
    ]
    archives = [
        file_row("v", zip_content('[{"p":1,"p":2,"cve":["A"]},7,{"cve":["C"]}]'))
    ]
    assert collect_cve_ids(spark, mentions.METASPLOIT, blobs) == ["CVE-1", "CVE-2"]
    assert collect_cve_ids(spark, mentions.VULNCHECK, archives) == ["A", "C"]
    feeds = land(metasploit_blobs=blobs, vulncheck_archives=archives)
    assert feed_loads.quarantine_downloads(feeds, warehouse, RUN_DATE).collect() == []


def test_oversized_zip_member_is_reported_without_decompression(monkeypatch):
    monkeypatch.setattr(archive_tasks, "MAX_MEMBER_BYTES", 100)
    batch = pa.RecordBatch.from_pylist(
        [
            file_row("bomb", zip_content(" " * 101)),
            file_row("sound", zip_content(" " * 100)),
        ]
    )
    (members,) = archive_tasks.extract_member(mentions.ARCHIVE_MEMBER, [batch])
    assert members["zip_problem"].to_pylist() == ["bad_zip", None]


def test_python_workers_return_archive_bytes_only_for_quarantine(land, warehouse):
    corrupt_archives = [("no zip", b"no zip"), ("cut list", zip_content("[{"))]
    feeds = land(
        vulncheck_archives=[
            file_row(*archive)
            for archive in [*corrupt_archives, ("sound", zip_content("[]"))]
        ]
    )
    archives_df = mentions.VULNCHECK.read(feeds.table("vulncheck_archives"))
    assert [row.content for row in archives_df.collect()] == [None] * 3
    quarantined = feed_loads.quarantine_downloads(feeds, warehouse, RUN_DATE).collect()
    assert_same_rows(
        ((row.download, bytes(row.content)) for row in quarantined), corrupt_archives
    )


def test_json_errors_report_line_and_column(spark, land):
    error_positions = {
        b"": (1, 1),
        b"\xef\xbb\xbf{}": (1, 1),
        b'{"a": 1}\n x': (2, 2),
        b'{"a": [1,\n': (2, 1),
        '["é", "open'.encode(): (1, 7),
        b'["a\\x': (1, 4),
        b'[1 "a\\x"]': (1, 4),
        b"[1.]": (1, 3),
        b'{"a": 1,}': (1, 9),
        b'\n"\xc3\xa9\xe9"': (2, 3),
    }
    feeds = land(
        mitre_files=[
            *(file_row(f"{n}.json", text) for n, text in enumerate(error_positions)),
            file_row("sound.json", [{}]),
        ],
        metasploit_blobs=[envelope("m", " []")] * 2,
        nuclei_blobs=[envelope("n", '{"a":\r\n\n{}\n 7')],
        vulncheck_archives=[
            file_row("v", zip_content("[tru]")),
            file_row("w", b"no zip"),
        ],
    )
    expected = [
        (f"{n}.json", *position) for n, position in enumerate(error_positions.values())
    ]
    errors_df = (
        json_fault_locations(spark, feeds.folder)
        .filter("message != ''")
        .select("download", "line_no", "column_no")
    )
    assert_same_rows(
        errors_df.collect(),
        [*expected, ("m", 1, 2), ("n", 1, 6), ("n", 4, 2), ("v", 1, 2)],
    )


def test_watchlist_returns_all_matching_feed_records(spark, land):
    tables = minimal_feeds() | {
        "watchlist": [{"watch_id": 1, "team_id": 1, "cve_id": cve(1)}] * 2
    }
    tables["kev_entries"].append(kev_entry(2, cve(1)))
    tables["nuclei_blobs"] += [
        envelope("c", {"ID": cve(1), "file_path": "check.yaml"})
    ] * 2
    record_keys = [
        ("exploitdb", "1"),
        ("metasploit", "module"),
        ("nuclei", ""),
        ("nuclei", "check.yaml"),
    ]
    record_keys += [
        ("github_poc", f"2099/{cve(1)}.md"),
        ("project_zero", f"2099/{cve(1)}.md"),
        ("vulncheck", "list.zip"),
    ]
    expected = [(*key, None, None, None, None) for key in record_keys] + [
        ("epss", "1", None, 0.9, "50.00%", True)
    ]
    expected += [("kev", "1", 1, None, None, None), ("kev", "2", 0, None, None, None)]
    actual = watchlist_feed_records(spark, land(**tables).folder).collect()
    assert_same_rows(actual, [(cve(1), *row) for row in expected])


def test_watchlist_records_match_feed_lookup(spark, odd_dir):
    pairs_df = (
        watchlist_feed_records(spark, odd_dir).select("cve_id", "feed").distinct()
    )
    assert_matches_sql(
        pairs_df,
        odd_dir,
        f"SELECT DISTINCT cve_id, feed FROM ({render_spec('watchlist_feed_lookup')})",
    )


def test_quarantine_preserves_raw_content_of_corrupt_downloads(land, warehouse):
    envelopes = [
        {"sha": "no_content", "content": " \n"},
        {"sha": "bad_base64", "content": "<p>Busy</p>"},
        envelope("bad_utf8", b"\xff"),
        envelope("bad_json", []),
    ]
    archives = [
        file_row("bad_zip", zip_content([])[:30]),
        file_row("no_member", zip_content([], "other.json")),
    ]
    feeds = land(
        metasploit_blobs=[*envelopes, *envelopes, envelope("sound", {})],
        vulncheck_archives=[*archives, file_row("sound", zip_content([]))],
    )
    quarantined_df = feed_loads.quarantine_downloads(feeds, warehouse, RUN_DATE)
    expected = {row["sha"]: row["content"].encode() for row in envelopes} | dict(
        row.values() for row in archives
    )
    assert column_by_key(quarantined_df, "reason", "content") == expected


@pytest.mark.parametrize("feed", mentions.MENTION_FEEDS, ids=lambda feed: feed.name)
def test_mention_feed_without_cve_ids_raises(land, warehouse, feed):
    with pytest.raises(EmptyFeedError, match=feed.name):
        feed_loads.load_mentions(feed, land(), warehouse, RUN_DATE)


def test_empty_feeds_fail_enrichment_but_not_status_query(spark, land):
    feeds = land(
        **minimal_feeds() | {"kev_entries": [kev_entry(1, None)], "nuclei_blobs": []}
    )
    with pytest.raises(EmptyFeedError) as exc_info:
        feed_loads.load_enriched(feeds, RUN_DATE)
    assert exc_info.value.feeds == ("kev", "nuclei")
    status = {row.feed: row[1:] for row in feed_status(spark, feeds.folder).collect()}
    assert status["kev"] == status["nuclei"] == (0, None, False, False)
    assert (status["epss"], status["nvd"]) == (
        (1, march(6), False, True),
        (2, RUN_DATE, True, True),
    )
