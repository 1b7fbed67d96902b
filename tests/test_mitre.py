"""Tests for flattening and loading MITRE records. All corrupt files are synthetic."""

import json

import pytest

from tests.builders import (
    RUN_DATE,
    column_by_key,
    cve,
    file_row,
    create_table_df,
    cve_record,
    cve_record_file,
)
from vulnsift.operators import mitre
from vulnsift.plans import mitre_load

CORRUPT_CASES = {
    "2099/cut.json": (
        b'{"cveMetadata": {"cveId": "CVE-2099-0009"}, "containers"',
        "bad_json",
    ),
    "2099/empty.json": (b"", "bad_json"),
    "2099/mark.json": (b"\xef\xbb\xbf{}", "bad_json"),
    "2099/trailing.json": (
        b'{"cveMetadata": {"cveId": "CVE-2099-0009"}} more',
        "bad_json",
    ),
    "2099/latin.json": (b'"caf\xe9"', "bad_utf8"),
}
CORRUPT_FILES = [
    file_row(path, content) for path, (content, _) in CORRUPT_CASES.items()
]
EXPECTED_REASONS = {path: reason for path, (_, reason) in CORRUPT_CASES.items()}


def collect_flattened_column(spark, column: str, *containers: dict) -> list:
    files_df = create_table_df(
        spark,
        "mitre_files",
        [cve_record_file(cve(n), **cna) for n, cna in enumerate(containers)],
    )
    return [
        row[column]
        for row in mitre.records(mitre.flatten_files(files_df))
        .orderBy("Mitre_CVE_ID")
        .collect()
    ]


def test_metric_position_takes_precedence_over_cvss_version(spark):
    v2, v4 = {"version": "2.0"}, {"version": "4.0"}
    metric_lists = [
        [{"other": {}}, {"cvssV2_0": v2}, {"cvssV4_0": v4}],
        [{"cvssV2_0": v2, "cvssV4_0": v4}],
        [],
    ]
    assert collect_flattened_column(
        spark, "Mitre_version", *({"metrics": metrics} for metrics in metric_lists)
    ) == ["2.0", "4.0", None]


def test_version_labels_use_defaults_for_missing_fields(spark):
    products = [
        {},
        {"versions": []},
        {"versions": [{}, {"version": "1.0", "status": "affected"}]},
    ]
    labels = collect_flattened_column(
        spark,
        "Mitre_Impacted_Product_Versions",
        *({"affected": [product]} for product in products),
    )
    assert labels == [
        "No versions available",
        "",
        "Unspecified (No status); 1.0 (affected)",
    ]


def test_packetstorm_flag_requires_one_url_to_match_all_conditions(spark):
    cases = {
        ("packetstorm.example/files/1",): True,
        ("packetstorm.example/files/advisories/1",): False,
        ("PacketStorm.example/files/1",): False,
        ("packetstorm.example/news", "other.example/exploit"): False,
    }
    containers = ({"references": [{"url": url} for url in urls]} for urls in cases)
    assert collect_flattened_column(spark, "Mitre_PacketStorm", *containers) == list(
        cases.values()
    )


def test_flatten_keeps_last_value_for_duplicate_keys(spark):
    cvss = '{"version": "3.0", "scope": "a", "version": "3.1", "scope": "b"}'
    text = json.dumps(cve_record(cve(1), metrics=[{"cvssV3_1": "here"}])).replace(
        '"here"', cvss
    )
    (row,) = mitre.flatten_files(
        create_table_df(spark, "mitre_files", [file_row("2099/a.json", text)])
    ).collect()
    assert (row.Mitre_version, row.Mitre_otherKeys) == ("3.1", {"scope": "b"})


@pytest.mark.parametrize(
    "mistyped", ["text", 3, {"a": 1}, [1, {"value": "x"}], [[1], 2]]
)
def test_duplicate_keys_with_type_mismatch_preserve_record(spark, mistyped):
    record = cve_record(cve(1), descriptions=mistyped, references=[{"url": "kept"}])
    text = (
        '{"dataVersion": 1, "dataVersion": 2, ' + json.dumps(record, sort_keys=True)[1:]
    )
    (row,) = mitre.flatten_files(
        create_table_df(spark, "mitre_files", [file_row("2099/a.json", text)])
    ).collect()
    assert (row.Mitre_CVE_ID, row.Mitre_Description, row.Mitre_References) == (
        cve(1),
        "",
        "kept",
    )


def test_snapshot_reports_skipped_files(land, warehouse):
    ignored_files = [
        file_row("root.json", cve_record(cve(2))),
        file_row("2099/list.json", [cve_record(cve(3))]),
    ]
    feeds = land(mitre_files=[cve_record_file(cve(1)), *ignored_files, *CORRUPT_FILES])
    assert [
        row.Mitre_CVE_ID
        for row in mitre_load.snapshot_mitre(feeds, warehouse, RUN_DATE).collect()
    ] == [cve(1)]
    assert (
        column_by_key(
            mitre.select_skipped_files(warehouse.mitre_snapshots.read()),
            "download",
            "problem",
        )
        == EXPECTED_REASONS
    )


def test_bundles_preserve_raw_records_and_are_overwritten_on_rerun(land, warehouse):
    mitre_load.bundle_years(
        land(mitre_files=[file_row("2098/gone.json", {})]), warehouse, RUN_DATE
    )
    text = json.dumps(cve_record(cve(1)) | {"unheardOf": [1.50, "é"]}, indent=1)
    mitre_load.bundle_years(
        land(mitre_files=[file_row("2099/a/b.json", text), *CORRUPT_FILES]),
        warehouse,
        RUN_DATE,
    )
    bundles_df = warehouse.mitre_bundles.read()
    assert column_by_key(
        bundles_df.filter("dataset = '2099'"), "file_path", "record"
    ) == {"2099/a/b.json": text}
    assert (
        column_by_key(
            bundles_df.filter("dataset != '2099'"), "file_path", "file_status"
        )
        == EXPECTED_REASONS
    )


def test_json_bundles_load_records_and_report_invalid_files(warehouse, tmp_path):
    elements = [
        cve_record(cve(2)),
        None,
        json.dumps(cve_record(cve(8))),
        [cve_record(cve(9))],
        cve_record(cve(1)),
    ]
    files = {
        "2099": json.dumps(elements),
        "cut": f"[{json.dumps(elements[0])},",
        "blank": "",
        "none": "[7]",
        "object": "{}",
    }
    (tmp_path / "arrays").mkdir()
    for bundle, text in files.items():
        (tmp_path / "arrays" / f"{bundle}.json").write_text(text)
    records_df = mitre_load.load_json_bundles(
        str(tmp_path / "arrays"), warehouse, RUN_DATE
    )
    assert sorted(row[:3] for row in records_df.collect()) == [
        ("2099", 0, cve(2)),
        ("2099", 4, cve(1)),
    ]
    expected_errors = {
        "cut": "bad_json",
        "blank": "bad_json",
        "none": "no_records",
        "object": "no_array",
    }
    assert (
        column_by_key(warehouse.damaged_downloads(), "download", "problem")
        == expected_errors
    )


def test_duplicate_keys_with_type_mismatch_preserve_valid_elements(spark):
    references = ["x", {"url": "packetstorm.example/files/1"}]
    record = cve_record(
        cve(1),
        metrics=[7, {"cvssV3_1": {"vectorString": "kept"}}],
        references=references,
    )
    text = '{"dataVersion": 1, "dataVersion": 2, ' + json.dumps(record)[1:]
    (row,) = mitre.flatten_files(
        create_table_df(spark, "mitre_files", [file_row("2099/a.json", text)])
    ).collect()
    assert (row.Mitre_vectorString, row.Mitre_PacketStorm) == ("kept", True)


def test_loads_valid_json_with_deep_nesting_or_long_tokens(spark):
    extra_fields = [f'"deep": {"[" * depth}{"]" * depth}' for depth in (1001, 100_000)]
    extra_fields += [
        f'"number": {"9" * 1200}',
        f'"{"k" * 60_000}": 1',
        f'"{"k" * 60_000}\t": 1',
    ]
    texts = (
        f"{{{field}, {json.dumps(cve_record(cve(n)))[1:]}"
        for n, field in enumerate(extra_fields)
    )
    files_df = create_table_df(
        spark,
        "mitre_files",
        [file_row(f"2099/{n}.json", text) for n, text in enumerate(texts)],
    )
    assert [
        row.file_status for row in sorted(mitre.audit_files(files_df).collect())
    ] == ["valid"] * 4 + ["bad_json"]
    loaded_rows = mitre.records(mitre.flatten_files(files_df)).collect()
    assert sorted(row.Mitre_CVE_ID for row in loaded_rows) == [cve(n) for n in range(4)]


def test_thousands_of_cvss_keys_are_expanded_to_columns(land, warehouse):
    many_keys_file = cve_record_file(
        cve(1), metrics=[{"cvssV3_1": {f"key{n}": n for n in range(2500)}}]
    )
    wide_table = mitre_load.union_years(
        land(mitre_files=[many_keys_file, cve_record_file(cve(2))]), warehouse, RUN_DATE
    )
    assert sorted(mitre.count_populated_columns(wide_table).collect()) == sorted(
        ("2099", f"Mitre_key{n}", 2, 1) for n in range(2500)
    )


def test_colliding_column_names_are_disambiguated(land, warehouse):
    cvss_fields = {
        "scope": "a",
        "Scope": "b",
        "Description": "c",
        "Mitre_own": "d",
        "never": None,
    }
    feeds = land(
        mitre_files=[cve_record_file(cve(1), metrics=[{"cvssV3_1": cvss_fields}])]
    )
    wide_table = mitre_load.union_years(feeds, warehouse, RUN_DATE)
    (row,) = wide_table.rows.collect()
    actual = {
        name: row[stored_name] for name, stored_name in wide_table.cvss_columns.items()
    }
    assert actual == {
        "Mitre_scope": "a",
        "Mitre_Scope": "b",
        "Mitre_Description": "c",
        "Mitre_own": "d",
    }
    assert row.Mitre_Description == ""
