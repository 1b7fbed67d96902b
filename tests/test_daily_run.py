import codecs
import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from tests.builders import (
    RUN_DATE,
    column_by_key,
    cve,
    envelope,
    file_row,
    march,
    nvd_entry,
    cve_record_file,
    minimal_feeds,
)
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, shared_tables_dir, sql_views
from vulnsift import EmptyFeedError
from vulnsift.errors import NotPublishedError
from vulnsift.plans import evidence
from vulnsift.plans.daily_run import backfill, run_daily
from vulnsift.plans.restart_drill import run_restart_drill
from vulnsift.queries import reports
from vulnsift.queries.specs import render_spec


def expected_report(data_dir: str, columns: str, **spec_options) -> list[tuple]:
    return (
        sql_views(data_dir)
        .sql(
            f"SELECT {columns} FROM ({render_spec('daily_rescore_run', **spec_options)})"
        )
        .fetchall()
    )


def read_run_statuses(warehouse) -> list[str]:
    return [row.status for row in warehouse.run_log.read().orderBy("attempt").collect()]


def test_run_publishes_scores_snapshots_and_run_log(spark, land, warehouse):
    run_daily(spark, land(**minimal_feeds()).folder, warehouse.location, RUN_DATE)
    columns = (
        "CVE_ID",
        "CVE_TrueUp_Missing",
        "Sum_of_Flagging_Sources",
        "exploit_maturity",
        "temporal_score",
        "verdict",
    )
    expected = [
        (cve(1), "", 10, "E:H/RL:U/RC:C", 9.8, "valid"),
        (cve(2), "MITRE", 0, "E:U/RL:O/RC:C", 8.5, "valid"),
        (cve(3), None, 1, "", None, "no_vector"),
    ]
    assert_same_rows(
        warehouse.full_reports.read(RUN_DATE).select(*columns).collect(), expected
    )
    output_tables = (
        warehouse.partial_reports,
        warehouse.nvd_snapshots(),
        warehouse.mitre_snapshots,
    )
    assert [table.read(RUN_DATE).count() for table in output_tables] == [3, 2, 1]
    (attempt,) = warehouse.run_log.read().collect()
    assert attempt.status == "succeeded"
    assert json.loads(attempt.summary)["temporal_severities"] == {
        "CRITICAL": 1,
        "HIGH": 1,
        "UNSCORED": 1,
    }


def test_rerun_overwrites_its_date_partition_only_on_success(spark, land, warehouse):
    tables = minimal_feeds()
    backfill(spark, land(**tables).folder, warehouse.location, march(6), march(7))
    initial_partitions = warehouse.partial_reports.published()

    for empty_feeds in (
        {"epss_scores": "epss"},
        {"github_notes": "github_poc", "nuclei_blobs": "nuclei"},
    ):
        with pytest.raises(EmptyFeedError) as exc_info:
            run_daily(
                spark,
                land(**tables | dict.fromkeys(empty_feeds, [])).folder,
                warehouse.location,
                RUN_DATE,
            )
        assert exc_info.value.feeds == tuple(empty_feeds.values())
    assert warehouse.partial_reports.published() == initial_partitions

    tables["exploitdb_rows"].pop()
    run_daily(spark, land(**tables).folder, warehouse.location, RUN_DATE)
    assert Counter(
        row.report_date for row in warehouse.partial_reports.read().collect()
    ) == {march(6): 3, march(7): 2}
    assert read_run_statuses(warehouse) == [
        "succeeded",
        "failed",
        "failed",
        "succeeded",
    ]


def test_empty_mention_feed_fails_run_before_publishing(spark, land, warehouse):
    with pytest.raises(EmptyFeedError, match="exploitdb"):
        run_daily(
            spark,
            land(**minimal_feeds() | {"exploitdb_rows": []}).folder,
            warehouse.location,
            RUN_DATE,
        )
    assert (
        warehouse.nvd_snapshots().published()
        == warehouse.mitre_snapshots.published()
        == {}
    )
    assert warehouse.full_reports.folder.find("*") == []


def test_backfill_records_corrupt_downloads_and_incomplete_fetches(
    spark, land, warehouse
):
    # The truncated file and envelope are synthetic.
    tables = minimal_feeds()
    tables["mitre_files"].append(file_row("2099/cut.json", "{"))
    tables["metasploit_blobs"].append(envelope("cut", "{"))
    tables["nvd_entries"].append(
        nvd_entry(9, cve(9), march(6), fetch_id=2, total_results=5)
    )
    backfill(
        spark,
        land(**tables).folder,
        warehouse.location,
        march(6),
        march(7),
        full_only=True,
    )
    assert column_by_key(warehouse.damaged_downloads(), "feed", "download") == {
        "mitre": "2099/cut.json",
        "metasploit": "cut",
    }
    assert column_by_key(warehouse.short_fetches.read(), "run_date", "n_received") == {
        march(6): 1
    }


def test_rows_are_exploded_by_date_after_final_shuffle(land, capsys):
    evidence.build_reports_for_dates(
        land(**minimal_feeds()), [march(6), march(7)]
    ).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange", 1)
    assert (
        "report_date#" in post_shuffle_plan and "report_date#" not in pre_shuffle_plan
    )


def test_run_interrupted_before_publishing_leaves_no_visible_output(
    spark, land, warehouse
):
    input_dir = land(**minimal_feeds()).folder
    published_df = run_restart_drill(
        spark, input_dir, warehouse.location, RUN_DATE, stop_after="all_reports_written"
    )
    patched_cve_df = published_df.filter(f"CVE_ID = '{cve(2)}'")
    assert column_by_key(patched_cve_df, "report_date", "temporal_score") == {
        march(6): 9.0,
        march(7): 8.5,
    }
    assert read_run_statuses(warehouse) == ["succeeded", "failed", "succeeded"]


def test_restarted_run_matches_uninterrupted_run(spark):
    data_dir = shared_tables_dir("sf0.01")
    columns = "Sum_of_Flagging_Sources, temporal_vector, base_score, temporal_score"
    expected = []
    for day in (march(6), march(7)):
        snapshot = sql_views(data_dir).sql(render_spec("nvd_daily_refresh", day))
        updated_dates = dict(snapshot.select("NVD_CVE_ID, NVD_Date_Updated").fetchall())
        rows = expected_report(data_dir, f"CVE_ID, {columns}", run_date=day)
        expected += [
            (day, cve_id, updated_dates.get(cve_id), *values)
            for cve_id, *values in rows
        ]
    assert_same_rows(reports.daily_run_restart(spark, data_dir).collect(), expected)


def test_legacy_run_matches_sql_spec(spark, odd_dir):
    result_df = reports.daily_run_legacy(spark, odd_dir)
    assert_same_rows(
        result_df.collect(),
        expected_report(odd_dir, ", ".join(result_df.columns), legacy=True),
    )


def test_backfill_matches_individual_daily_runs(spark, odd_dir):
    columns = "coalesce(temporal_severity, 'UNSCORED'), Sum_of_Flagging_Sources"
    expected = []
    for day in map(march, range(2, 8)):
        if all(
            accepted
            for *_, accepted in sql_views(odd_dir)
            .sql(render_spec("feed_status", day))
            .fetchall()
        ):
            rows = expected_report(odd_dir, columns, run_date=day)
            for band, n_rows in Counter(band for band, _ in rows).items():
                expected.append(
                    (
                        day,
                        band,
                        n_rows,
                        sum(n for row_band, n in rows if row_band == band),
                    )
                )
    assert_same_rows(reports.report_backfill(spark, odd_dir).collect(), expected)


def test_backfill_skips_dates_with_missing_feeds(spark, land, warehouse):
    backfill(
        spark, land(**minimal_feeds()).folder, warehouse.location, march(5), march(8)
    )
    for table in (
        warehouse.full_reports,
        warehouse.partial_reports,
        warehouse.partial_reports_csv,
    ):
        assert list(table.published()) == [march(6), march(7)]
    with pytest.raises(NotPublishedError):
        warehouse.full_reports.read(march(8))


def classify_change(old: tuple | None, new: tuple | None) -> str:
    if old is None or new is None:
        return "added" if old is None else "removed"
    if old[1] == new[1]:
        return "vector_only"
    if old[1] is None or new[1] is None:
        return "scored" if old[1] is None else "unscored"
    return "raised" if new[1] > old[1] else "lowered"


@pytest.mark.parametrize("day", [2, 7])
def test_day_diff_reports_changes_since_previous_day(spark, odd_dir, day):
    columns = "CVE_ID, temporal_vector, temporal_score"
    old, new = (
        {
            row[0]: row[1:]
            for row in expected_report(odd_dir, columns, run_date=march(n))
        }
        for n in (day - 1, day)
    )
    expected = []
    for cve_id in old | new:
        if old.get(cve_id) != new.get(cve_id):
            vectors, scores = zip(
                old.get(cve_id, (None, None)), new.get(cve_id, (None, None))
            )
            expected.append(
                (
                    cve_id,
                    classify_change(old.get(cve_id), new.get(cve_id)),
                    *vectors,
                    *scores,
                )
            )
    assert expected
    assert_same_rows(
        reports.report_day_diff(spark, odd_dir, march(day)).collect(), expected
    )


def test_partial_report_text_round_trips_through_table_and_csv(spark, land, warehouse):
    # The synthetic formulas represent text that a spreadsheet must display without evaluating (CSV injection).
    texts = {
        cve(100 + n): text
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, "@SUM(A1)", "-2+3", "long " * 20_000]
        )
    }
    tables = minimal_feeds()
    for index, (cve_id, text) in enumerate(texts.items()):
        tables["nvd_entries"].append(
            nvd_entry(100 + index, cve_id, descriptions=[{"lang": "en", "value": text}])
        )
    run_daily(spark, land(**tables).folder, warehouse.location, RUN_DATE)

    stored = column_by_key(
        warehouse.partial_reports.read(), "CVE_ID", "NVD_Description"
    )
    assert stored == texts | {cve(1): "", cve(2): "", cve(3): None}
    exported = {}
    for part_file in Path(
        warehouse.partial_reports_csv.published()[RUN_DATE].removeprefix("file:")
    ).glob("*.csv"):
        assert part_file.read_bytes().startswith(codecs.BOM_UTF8 + b"CVE_ID,")
        with part_file.open(newline="", encoding="utf-8-sig") as csv_file:
            exported |= {
                row["CVE_ID"]: row["NVD_Description"]
                for row in csv.DictReader(csv_file)
            }
    assert not any(text.startswith(("=", "+", "-", "@")) for text in exported.values())
    unescaped = {cve_id: text.removeprefix("'") for cve_id, text in exported.items()}
    assert unescaped == {cve_id: text or "" for cve_id, text in stored.items()}


def test_wide_report_flattens_keys_into_scalar_columns(spark, land):
    tables = minimal_feeds()
    tables["mitre_files"].append(
        cve_record_file(
            cve(2), metrics=[{"cvssV3_1": {"baseScore": 5, "scope": "CHANGED"}}]
        )
    )
    tables["nvd_entries"][2]["metrics"]["cvssMetricV31"][0]["cvssData"]["otherKeys"] = {
        "scope": "UNCHANGED"
    }
    wide_df = reports.full_report_wide(spark, land(**tables).folder)
    assert {dtype for _, dtype in wide_df.dtypes} == {
        "string",
        "int",
        "bigint",
        "double",
        "boolean",
        "date",
    }
    (row,) = wide_df.filter(f"CVE_ID = '{cve(2)}'").collect()
    assert (
        row.NVD_scope,
        row.Mitre_scope,
        row.Mitre_baseScore,
        row.temporal_score,
    ) == ("UNCHANGED", "CHANGED", 5, 8.5)
    assert json.loads(row.NVD_Reference_Urls) == {
        "https://vendor.example/fix": ["Patch"]
    }


def test_wide_report_takes_extra_keys_from_selected_metric(spark, land):
    tables = minimal_feeds()
    tables["nvd_entries"][2]["metrics"]["cvssMetricV31"].insert(
        0, {"type": "Secondary"}
    )
    # All of these rows, including the malformed ones, are synthetic.
    extras = [
        (1, 0, '{"scope": "own", "Scope": "rare"}'),
        (2, 0, '{"ofAnOlderEntry": 1}'),
        (3, 0, '{"ofAnotherMetric": 1}'),
        (3, 1, '{"cut": '),
        (3, 1, '[{"inList": 1}]'),
        (3, 1, None),
        (
            3,
            1,
            '{"scope": "first", "scope": "last", "a.b c": [1], "Patch": 7, "vectorString": "x", "unset": null}',
        ),
        (3, 1, '{"ofALaterRow": 1}'),
    ]
    tables["nvd_cvss_extras"] = [
        dict(
            extra_id=n,
            entry_id=entry_id,
            metric_key="cvssMetricV31",
            metric_position=position,
            cvss_json=text,
        )
        for n, (entry_id, position, text) in enumerate(extras)
    ]
    rows = {
        row.CVE_ID: row
        for row in reports.full_report_wide(spark, land(**tables).folder).collect()
    }
    extra_columns = ("NVD_scope", "NVD_Scope_2", "NVD_a.b c", "NVD_Patch_2")
    assert {
        cve_id: tuple(row[name] for name in extra_columns)
        for cve_id, row in rows.items()
    } == {
        cve(1): ("own", "rare", None, None),
        cve(2): ("last", None, "[1]", "7"),
        cve(3): (None,) * 4,
    }
    excluded_keys = (
        "ofAnOlderEntry",
        "ofALaterRow",
        "unset",
        "cut",
        "inList",
        "ofAnotherMetric",
        "vectorString_2",
    )
    assert not any(f"NVD_{key}" in rows[cve(2)] for key in excluded_keys)
    assert (rows[cve(2)].NVD_Patch, rows[cve(2)].NVD_vectorString) == (
        True,
        rows[cve(1)].NVD_vectorString,
    )
