import random
from datetime import date

import pytest

from tests.builders import (
    RUN_DATE,
    V2_HIGH,
    V4_CRITICAL,
    column_by_key,
    cve,
    create_table_df,
    march,
    cvss_metric,
    nvd_entry,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_stage_metrics
from vulnsift import EmptyFeedError, Policy
from vulnsift.days import compare_with_previous
from vulnsift.operators import nvd, nvd_audit
from vulnsift.operators.nvd_snapshots import (
    RunCalendar,
    summarise_snapshot_changes,
    build_snapshots,
)
from vulnsift.plans import evidence
from vulnsift.plans.nvd_refresh import keep_ledger, load_full_listing, refresh_nvd
from vulnsift.queries.specs import render_spec
from vulnsift.sources.tables import LandedTables
from vulnsift.sources.warehouse import Warehouse


def create_entries_df(spark, *rows):
    return create_table_df(spark, "nvd_entries", list(rows))


def entry_ids_by_cve(snapshot_df) -> dict:
    return column_by_key(snapshot_df, "NVD_CVE_ID", "entry_id")


def test_metric_selection_ranks_version_before_type_and_skips_unusable_lists(spark):
    v2_metrics = [cvss_metric(V2_HIGH, "2.0")]
    unknown_type_metrics = [cvss_metric(kind="Other")]
    mixed_metrics = [
        None,
        cvss_metric("second", kind="Secondary"),
        cvss_metric("first"),
        cvss_metric("later"),
    ]
    entries_df = create_entries_df(
        spark,
        nvd_entry(
            1,
            cve(1),
            metrics={
                "cvssMetricV31": [cvss_metric("newer", kind="Secondary")],
                "cvssMetricV2": v2_metrics,
            },
        ),
        nvd_entry(2, cve(2), metrics={"cvssMetricV31": mixed_metrics}),
        nvd_entry(
            3,
            cve(3),
            metrics={
                "cvssMetricV4": [],
                "cvssMetricV31": unknown_type_metrics,
                "cvssMetricV2": v2_metrics,
            },
        ),
        nvd_entry(
            4, cve(4), metrics={"cvssMetricV40": [cvss_metric(V4_CRITICAL, "4.0")]}
        ),
    )
    expected = {1: "newer", 2: "first", 3: V2_HIGH}
    assert column_by_key(
        nvd.flatten_entries(entries_df), "entry_id", "NVD_vectorString"
    ) == expected | {4: V4_CRITICAL}
    assert (
        column_by_key(
            nvd.flatten_entries(entries_df, Policy(legacy=True)),
            "entry_id",
            "NVD_vectorString",
        )
        == expected
    )


def test_outcome_reports_exclusion_reason(spark):
    entries_df = create_entries_df(
        spark,
        nvd_entry(1, "", vuln_status="Rejected"),
        nvd_entry(2, cve(2), vuln_status="rejected", metrics=None),
        nvd_entry(3, cve(3), metrics={}),
        nvd_entry(4, cve(4), vuln_status=None),
    )
    expected = {1: "no_id", 2: "rejected", 3: "unscored", 4: "usable"}
    assert (
        column_by_key(nvd.select_entry_metrics(entries_df), "entry_id", "outcome")
        == expected
    )


def test_nested_lists_are_flattened(spark):
    entry = nvd_entry(
        1,
        cve(1),
        descriptions=[
            {"lang": "es", "value": "fallo"},
            {"lang": "en", "value": "flaw"},
            {"lang": "en", "value": "x"},
        ],
        refs=[
            {"url": "a", "tags": ["patch"]},
            {"url": "b", "tags": ["Exploit"]},
            {"url": "a"},
            {"tags": ["x"]},
        ],
        weaknesses=[
            {"description": [{"value": "CWE-1"}, {}]},
            {},
            {"description": [{"value": "CWE-1"}]},
        ],
    )
    full_row, minimal_row = (
        nvd.flatten_entries(create_entries_df(spark, entry, nvd_entry(2, cve(2))))
        .orderBy("entry_id")
        .collect()
    )
    fields = (
        "NVD_Description",
        "NVD_Reference_Urls",
        "NVD_Patch",
        "NVD_has_reference",
        "NVD_CWEs",
        "NVD_CPEs",
    )
    tags_by_url = {"a": [], "b": ["Exploit"]}
    assert [full_row[name] for name in fields] == [
        "flaw",
        tags_by_url,
        True,
        True,
        ["CWE-1", "", "CWE-1"],
        "[]",
    ]
    assert [minimal_row[name] for name in fields] == ["", {}, False, False, [], "[]"]


def test_change_window_bounds_are_inclusive(spark):
    timestamps = [
        "2025-03-03T23:59:59",
        "2025-03-04T00:00:00",
        "2025-03-07T23:59:59",
        "2025-03-08",
        "soon",
        None,
    ]
    entries_df = create_entries_df(
        spark,
        *(
            nvd_entry(n, cve(n), last_modified=timestamp)
            for n, timestamp in enumerate(timestamps)
        ),
    )
    assert column_by_key(
        nvd.select_changed_entries(entries_df), "entry_id", "modified_date"
    ) == {1: march(4), 2: march(7)}


def test_missing_page_is_reported_as_gap(spark):
    rows = [
        nvd_entry(n, cve(n), start_index=n // 2 * 2, total_results=6)
        for n in (0, 1, 1, 4, 5)
    ]
    pages_df = nvd_audit.audit_page_completeness(create_entries_df(spark, *rows))
    actual = pages_df.select(
        "start_index", "n_received", "gap_before", "fetch_complete"
    ).collect()
    assert_same_rows(actual, [(0, 2, 0, False), (4, 4, 2, False)])


@pytest.mark.parametrize("block_bits", [0, 3])
def test_page_running_totals_carry_across_blocks(spark, odd_dir, block_bits):
    pages_df = nvd_audit.audit_page_completeness(
        LandedTables(spark, odd_dir).table("nvd_entries"), block_bits
    )
    assert_matches_sql(pages_df, odd_dir, render_spec("nvd_page_completeness"))


def test_rebuilds_run_on_first_of_month_and_after_gaps():
    calendar = RunCalendar(
        [date(2025, 2, 27), date(2025, 2, 28), march(1), march(2), march(4), march(5)]
    )
    assert calendar.rebuilds == [date(2025, 2, 27), march(1), march(4)]
    assert calendar.cycle(march(3)) == [march(1), march(2)]
    assert calendar.cycle(date(2025, 1, 1)) == []


HISTORY = [
    *(nvd_entry(n, cve(n), march(5), total_results=9) for n in (1, 2, 3, 4)),
    nvd_entry(5, cve(1), march(6), last_modified="2025-03-03T00:00:00"),
    nvd_entry(6, cve(2), march(6), vuln_status="Rejected"),
    nvd_entry(7, cve(3), march(7), last_modified="2024-01-01T00:00:00"),
    nvd_entry(8, cve(5), march(7)),
]


def test_refresh_upserts_in_entry_order_without_deleting(land, warehouse):
    snapshot_df = refresh_nvd(land(nvd_entries=HISTORY), warehouse, RUN_DATE)
    assert entry_ids_by_cve(snapshot_df) == {
        cve(1): 5,
        cve(2): 2,
        cve(3): 3,
        cve(4): 4,
        cve(5): 8,
    }
    assert list(warehouse.nvd_snapshots().published()) == [march(5), march(6), march(7)]
    assert column_by_key(warehouse.short_fetches.read(), "run_date", "n_received") == {
        march(5): 4
    }


def test_rerun_preserves_earlier_incomplete_fetch_reports(land, warehouse):
    for _ in range(2):
        refresh_nvd(land(nvd_entries=HISTORY), warehouse, RUN_DATE)
    assert column_by_key(warehouse.short_fetches.read(), "run_date", "n_received") == {
        march(5): 4
    }


def test_refresh_after_full_load_deduplicates_cve_ids(land, warehouse):
    feeds = land(nvd_entries=[nvd_entry(1, cve(1)), nvd_entry(2, cve(1))])
    load_full_listing(feeds, warehouse, RUN_DATE)
    assert entry_ids_by_cve(refresh_nvd(feeds, warehouse, march(8))) == {cve(1): 2}


def test_incremental_update_uses_stored_snapshot_and_overwrites_only_run_date(
    land, warehouse
):
    refresh_nvd(land(nvd_entries=HISTORY), warehouse, RUN_DATE)
    before = warehouse.nvd_snapshots().published()
    revised_entries = [
        nvd_entry(20, cve(20), march(6)),
        nvd_entry(21, cve(21), march(7)),
    ]
    refresh_nvd(land(nvd_entries=revised_entries), warehouse, RUN_DATE)
    after = warehouse.nvd_snapshots().published()
    assert [day for day in after if after[day] != before[day]] == [RUN_DATE]
    assert sorted(
        entry_ids_by_cve(warehouse.nvd_snapshots().read(RUN_DATE)).values()
    ) == [2, 3, 4, 5, 21]


def test_day_without_entries_reuses_latest_snapshot(land, warehouse):
    feeds = land(nvd_entries=HISTORY)
    latest_ids = entry_ids_by_cve(refresh_nvd(feeds, warehouse, RUN_DATE))
    published = warehouse.nvd_snapshots().published()
    assert entry_ids_by_cve(refresh_nvd(feeds, warehouse, march(8))) == latest_ids
    assert warehouse.nvd_snapshots().published() == published


def test_month_without_runs_falls_back_to_latest_run(land):
    snapshot_df = evidence.build_nvd_snapshot(
        land(nvd_entries=HISTORY), date(2025, 4, 9)
    )
    assert sorted(entry_ids_by_cve(snapshot_df).values()) == [2, 3, 4, 5, 8]


def test_ledger_reflects_stored_snapshots(land, warehouse):
    load_full_listing(
        land(nvd_entries=[nvd_entry(0, cve(9), march(1))]), warehouse, march(1)
    )
    expected = [
        (march(5), "rebuild", march(1), 4, 4, 0, 1),
        (march(6), "update", march(5), 4, 0, 1, 0),
        (march(7), "update", march(6), 5, 1, 0, 0),
    ]
    assert_same_rows(
        keep_ledger(land(nvd_entries=HISTORY), warehouse).collect(), expected
    )


def test_daily_runs_match_backfill(spark, odd_dir, warehouse, tmp_path):
    feeds = LandedTables(spark, odd_dir)
    backfill_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    for day in evidence.load_nvd_calendar(feeds).days[:6]:
        refresh_nvd(feeds, warehouse, day, catch_up=False)
    refresh_nvd(feeds, backfill_warehouse, day)
    snapshot_dfs = (
        target.nvd_snapshots().read().select("snapshot_date", "entry_id")
        for target in (warehouse, backfill_warehouse)
    )
    assert_same_rows(*(df.collect() for df in snapshot_dfs))


@pytest.mark.parametrize("job", [refresh_nvd, load_full_listing])
def test_empty_snapshot_is_not_published(land, warehouse, job):
    with pytest.raises(EmptyFeedError):
        job(
            land(nvd_entries=[nvd_entry(1, cve(1), vuln_status="Rejected")]),
            warehouse,
            RUN_DATE,
        )
    assert warehouse.nvd_snapshots().published() == {}


def test_refresh_handles_empty_previous_snapshot(land, warehouse):
    rows = [
        nvd_entry(1, None, march(5)),
        nvd_entry(2, None, march(6)),
        nvd_entry(3, cve(3)),
    ]
    assert entry_ids_by_cve(
        refresh_nvd(land(nvd_entries=rows), warehouse, RUN_DATE)
    ) == {cve(3): 3}


def assert_memory_does_not_grow_with_days(spark, land, tmp_path, job) -> None:
    """Assert that peak memory per task grows by under 50% when a 20 MB listing spans 12 runs instead of 3."""
    listing = [
        nvd_entry(n, cve(n), march(1), configurations="x" * 100_000) for n in range(200)
    ]

    def measure_peak_memory(n_days: int) -> int:
        feeds = land(
            nvd_entries=listing
            + [nvd_entry(-day, cve(0), march(day)) for day in range(2, n_days + 1)]
        )
        stages = collect_stage_metrics(
            spark, lambda: job(feeds, Warehouse(spark, str(tmp_path / str(n_days))))
        )
        return max(
            stage.peakExecutionMemory() // max(stage.numTasks(), 1) for stage in stages
        )

    assert measure_peak_memory(12) < 1.5 * measure_peak_memory(3)


def test_ledger_memory_does_not_grow_with_days(spark, land, tmp_path):
    assert_memory_does_not_grow_with_days(spark, land, tmp_path, keep_ledger)


def test_backfill_memory_does_not_grow_with_days(spark, land, tmp_path):
    assert_memory_does_not_grow_with_days(
        spark, land, tmp_path, lambda *args: refresh_nvd(*args, march(31))
    )


DAYS_BY_SOURCE = {march(1): [march(1), march(2)], march(2): [march(2)]}


def versions(spark, cve_id_expr: str):
    """Return 6,000 rows, with even entry IDs dated 1 March and odd entry IDs dated 2 March."""
    date_expr = "date_add(DATE'2025-03-01', int(id % 2))"
    columns = (
        "id AS entry_id",
        f"{cve_id_expr} AS NVD_CVE_ID",
        f"{date_expr} AS run_date",
        f"{date_expr} AS source_date",
    )
    return spark.range(0, 6000, numPartitions=4).selectExpr(*columns)


def test_build_snapshots_shuffles_each_row_once(spark):
    stages = collect_stage_metrics(
        spark,
        lambda: build_snapshots(versions(spark, "string(id DIV 2)"), DAYS_BY_SOURCE),
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 6100


def test_skewed_cve_is_deduplicated_before_shuffle(spark):
    skewed_df = versions(spark, "IF(id < 5000, 'hot', string(id))")
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(build_snapshots(skewed_df, DAYS_BY_SOURCE))
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 1100
    hot_key_df = results[0].filter("NVD_CVE_ID = 'hot'")
    assert column_by_key(hot_key_df, "snapshot_date", "entry_id") == {
        march(1): 4998,
        march(2): 4999,
    }
    assert results[0].count() == 501 + 1001


def test_build_snapshots_handles_duplicates_null_ids_and_empty_input(spark):
    edge_case_df = versions(
        spark,
        "CASE WHEN id < 3000 THEN NULL WHEN id < 5999 THEN 'it\\'s hot' ELSE '' END",
    )
    actual = (
        build_snapshots(edge_case_df.union(edge_case_df), DAYS_BY_SOURCE)
        .select("snapshot_date", "NVD_CVE_ID", "entry_id")
        .collect()
    )
    day1_rows = [(None, 2998), ("it's hot", 5998)]
    day2_rows = [(None, 2999), ("it's hot", 5997), ("", 5999)]
    assert_same_rows(
        actual,
        [(march(1), *row) for row in day1_rows]
        + [(march(2), *row) for row in day2_rows],
    )
    assert (
        build_snapshots(edge_case_df.filter("entry_id < 0"), DAYS_BY_SOURCE).count()
        == 0
    )


def test_ledger_shuffles_each_stored_row_once(spark):
    days, actual = [march(1), march(2)], []
    snapshots_df = (
        versions(spark, "string(id % 2999)")
        .filter("id < 5998")
        .withColumnRenamed("run_date", "snapshot_date")
    )
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            summarise_snapshot_changes(snapshots_df, days, RunCalendar(days)).collect()
        ),
    )
    expected = [
        (march(1), "rebuild", None, 2999, 2999, 0, 0),
        (march(2), "update", march(1), 2999, 0, 2999, 0),
    ]
    assert_same_rows(actual, expected)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 6100


@pytest.mark.parametrize("n_rows", [0, 300])
def test_comparison_strategies_agree_on_gaps_nulls_and_duplicates(spark, n_rows):
    days = [march(n) for n in (1, 2, 4, 5, 9)]
    choice = random.Random(1).choice
    keys = [None, "", *map(cve, range(40))]
    rows = [
        (choice([*days, None]), choice(keys), choice([n, -n, None]))
        for n in range(n_rows)
    ]
    df = spark.createDataFrame(rows + rows[::3], "day DATE, id STRING, entry BIGINT")
    for order in ("~entry", "IF(entry < 0, NULL, entry)"):
        columns = dict(day="day", key="id", value="entry", order=order)
        actual_df = compare_with_previous(df, days, **columns, few_repeats=True)
        assert_same_rows(
            actual_df.collect(), compare_with_previous(df, days, **columns).collect()
        )
