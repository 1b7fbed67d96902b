"""Streaming job tests. Each job is rebuilt for every batch, so all state must be recovered from storage."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    V2_HIGH,
    V3_CRITICAL,
    column_by_key,
    cve,
    epss_line,
    file_row,
    create_table_df,
    march,
    nvd_entry,
    cve_record,
)
from tests.support import assert_same_rows, settings
from vulnsift.frames import first_per_key
from vulnsift.sources.tables import stream_table
from vulnsift.streaming import catalogues, scores, signals, watchlist
from vulnsift.streaming.live_table import LiveTable


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends a batch to a source table, restarts the job and returns it once caught up."""
    batch_ids = count()

    def run_batch(table: str, make_job, *rows: dict):
        create_table_df(spark, table, list(rows)).write.parquet(
            f"{tmp_path}/{table}.parquet/{next(batch_ids)}"
        )
        job = make_job(stream_table(spark, str(tmp_path), table), f"{tmp_path}/output")
        job.catch_up()
        return job

    return run_batch


def test_live_table_merges_compacts_and_ignores_replayed_batches(spark, tmp_path):
    def create_df(*pairs):
        return spark.createDataFrame(pairs, "key INT, value INT")

    def get_latest_records(versions_df):
        return first_per_key(versions_df, ["key"], "batch_id DESC")

    table = LiveTable(
        spark, str(tmp_path), create_df().schema, get_latest_records, max_parts=2
    )
    assert table.read().collect() == []
    for batch_id in range(4):
        table.upsert(create_df((0, batch_id), (batch_id + 1, batch_id)), batch_id)
    table.upsert(create_df((0, -1)), 3)
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.upsert(create_df((0, -1)), 0)
    create_df((0, -2)).write.parquet(f"{tmp_path}/000000000004-changes-unfinished")
    assert column_by_key(table.read(), "key", "value") == {0: 3, 1: 0, 2: 1, 3: 2, 4: 3}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, tmp_path):
    def create_df(n_rows: int):
        return spark.range(0, n_rows, 1, 1).selectExpr(
            "id AS key", "xxhash64(id) AS value"
        )

    table = LiveTable(
        spark, str(tmp_path), create_df(0).schema, max_parts=4, lookup_key="key"
    )
    table.upsert(create_df(1_000_000), 0)
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 41):
        table.upsert(create_df(1), batch_id)
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 8
    )

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        affected_df = table.touched_by_last_batch()
        assert len(affected_df.collect()) == 41
    table_scan = affected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 41 <= table_scan.metrics().apply("numOutputRows").value() < 50_000


def test_alerts_are_written_incrementally(spark, deliver):
    deliver(
        "epss_scores",
        signals.probability_alerts,
        *(epss_line(n, cve(n), 0.9) for n in range(50)),
    )
    alerts_df = deliver(
        "epss_scores", signals.probability_alerts, epss_line(50, cve(1), 0.8, march(8))
    ).read()
    assert (
        alerts_df.count(),
        spark.read.parquet(*alerts_df.inputFiles()).filter("batch_id = 1").count(),
    ) == (50, 1)


def test_late_nvd_entry_does_not_overwrite_newer_entry(deliver):
    deliver(
        "nvd_entries",
        catalogues.nvd_table,
        nvd_entry(1, cve(1), march(7)),
        nvd_entry(2, cve(2), march(5)),
    )
    late_entries = [nvd_entry(9, cve(1), march(6)), nvd_entry(3, cve(2), march(5))]
    job = deliver(
        "nvd_entries",
        catalogues.nvd_table,
        *late_entries,
        nvd_entry(4, cve(2), vuln_status="Rejected"),
    )
    assert column_by_key(job.read(), "NVD_CVE_ID", "entry_id") == {cve(1): 1, cve(2): 3}


def test_change_feed_emits_each_change_once_in_its_first_batch(deliver):
    assert (
        deliver("nvd_entries", catalogues.nvd_change_feed, nvd_entry(1, cve(1)))
        .read()
        .count()
        == 1
    )
    duplicate = nvd_entry(2, cve(1))
    changed = nvd_entry(3, cve(1), vuln_status=None)
    job = deliver("nvd_entries", catalogues.nvd_change_feed, duplicate, changed)
    assert sorted(row.vuln_status for row in job.read().collect()) == ["", "Analyzed"]


def test_mitre_table_keeps_smallest_path_and_quarantines_invalid_files(deliver):
    # The truncated file is synthetic test data.
    deliver(
        "mitre_files",
        catalogues.mitre_table,
        file_row("b/1.json", cve_record(cve(1))),
        file_row("b/cut.json", "{"),
    )
    job = deliver(
        "mitre_files", catalogues.mitre_table, file_row("a/1.json", cve_record(cve(1)))
    )
    assert column_by_key(job.read(), "Mitre_CVE_ID", "file_path") == {
        cve(1): "a/1.json"
    }
    assert column_by_key(job.side_tables["quarantine"](), "download", "problem") == {
        "b/cut.json": "bad_json"
    }


def test_severity_totals_recover_from_partial_batch_failure(deliver, monkeypatch):
    def get_base_counts(job) -> dict:
        return column_by_key(job.read().filter("n_base != 0"), "severity", "n_base")

    def raise_storage_error(*_):
        raise OSError("the storage is away")

    critical = dict(cve_id=cve(1), nvd_vectorstring=V3_CRITICAL, nvd_version="3.1")
    high = dict(cve_id=cve(1), nvd_vectorstring=V2_HIGH, nvd_version="2.0")
    assert get_base_counts(
        deliver("scoring_inputs", scores.severity_totals, critical | {"row_id": 5})
    ) == {"CRITICAL": 1}
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "replace", raise_storage_error)
        deliver("scoring_inputs", scores.severity_totals, high | {"row_id": 2})
    job = deliver(
        "scoring_inputs",
        scores.severity_totals,
        critical | {"row_id": 9},
        {"row_id": 1, "cve_id": cve(2)},
    )
    assert get_base_counts(job) == {"HIGH": 1, "UNSCORED": 1}


def test_late_arriving_earlier_epss_line_retracts_alert(deliver):
    job = deliver(
        "epss_scores",
        signals.probability_alerts,
        epss_line(5, cve(1), 0.9),
        epss_line(6, cve(2), 0.1),
    )
    assert column_by_key(job.read(), "CVE_ID", "still_above") == {cve(1): True}
    late_lines = [epss_line(1, cve(1), None), epss_line(2, cve(2), 0.4, march(1))]
    job = deliver("epss_scores", signals.probability_alerts, *late_lines)
    assert_same_rows(
        job.read().collect(), [(cve(2), march(1), 1, march(7), 0.1, False)]
    )


def listing(watch_id: int, team_id: int, hour: int, cve_id: str = cve(1)) -> dict:
    return dict(
        watch_id=watch_id,
        team_id=team_id,
        cve_id=cve_id,
        listed_at=datetime(2025, 3, 1, hour, 30),
    )


HOT = {cve(1): 3}


def test_duplicate_listing_does_not_trigger_second_alert(spark, deliver):
    schema = "CVE_ID STRING, temporal_score DOUBLE, temporal_severity STRING, KEV INT"
    report_df = spark.createDataFrame(
        [(cve(1), 8.5, "HIGH", 1), (cve(2), 5.0, "MEDIUM", 1)], schema
    )

    def make_job(listings_df, output_path):
        return watchlist.urgent_alerts(listings_df, output_path, report_df, HOT)

    deliver("watchlist", make_job, listing(1, 1, 9), listing(2, 1, 9, cve(2)))
    job = deliver("watchlist", make_job, listing(1, 1, 9), listing(3, 1, 9))
    assert sorted(row.watch_id for row in job.read().collect()) == [1, 3]


def test_late_listings_update_past_hourly_counts(spark, deliver):
    kev_df = spark.createDataFrame([(cve(1),), (cve(1),)], "CVE_ID STRING")

    def make_job(listings_df, output_path):
        return watchlist.hourly_counts(listings_df, output_path, kev_df, HOT)

    deliver(
        "watchlist",
        make_job,
        listing(1, 1, 9),
        listing(2, 1, 23),
        listing(3, 1, 9, cve(2)),
    )
    job = deliver(
        "watchlist", make_job, listing(1, 1, 9), listing(4, 1, 9), listing(5, 2, 9)
    )
    counts = {
        row.hour_start.hour: (row.n_listings, row.n_teams)
        for row in job.read().collect()
    }
    assert counts == {9: (3, 2), 23: (1, 1)}
