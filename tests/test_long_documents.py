"""Tests for reading large JSON files in parts. All files, including the corrupt ones, are synthetic."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import RUN_DATE, as_bytes, column_by_key, cve, cve_record
from vulnsift.plans.download_scans import scan_kev_catalogues
from vulnsift.plans.mitre_load import load_json_bundles
from vulnsift.sources import long_documents
from vulnsift.tasks.json_parts import split_document

TEXTS = st.text('"\\,[]{}é ', max_size=6)
VALUES = st.recursive(
    st.none() | st.integers(0, 99) | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS | st.just("items"), children, max_size=3),
    max_leaves=5,
)


def split_into_parts(
    text: bytes, field: str | None, part_size: int
) -> list[tuple[int, bytes]]:
    return list(
        split_document(
            (
                text[start : start + part_size]
                for start in range(0, len(text), part_size)
            ),
            field,
            part_size,
        )
    )


def is_valid(text: bytes) -> bool:
    try:
        json.loads(text.decode())
    except ValueError:
        return False
    return True


@settings(deadline=None)
@given(st.lists(VALUES, max_size=8), st.integers(1, 30), st.sampled_from([None, 1]))
def test_split_preserves_elements_and_positions(items, part_size, indent):
    document = {"before": [1, {"items": [2, 3]}], "items": items, "after": [4, 5]}
    text = json.dumps(document, indent=indent, ensure_ascii=False).encode()
    parsed_items = []
    for first_position, part in split_into_parts(text, "items", part_size):
        assert first_position == len(parsed_items)
        parsed_items += json.loads(part)["items"]
    assert json.loads(part) | {"items": parsed_items} == document


@settings(deadline=None, max_examples=2000)
@given(
    st.lists(st.sampled_from([*'[]{}"\\, 1', "1,", "1,", '"a",']), max_size=12),
    st.integers(1, 5),
)
def test_split_does_not_change_json_validity(fragments, part_size):
    text = f"[{''.join(fragments)}]".encode()
    assert all(
        is_valid(part) for _, part in split_into_parts(text, None, part_size)
    ) == is_valid(text)


def test_part_size_is_bounded():
    assert (
        max(
            len(part)
            for _, part in split_into_parts(
                as_bytes([cve_record(cve(1))] * 10_000), None, 1000
            )
        )
        < 2000
    )


@pytest.fixture
def folder(tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(long_documents, "PART_BYTES", 300)
    (tmp_path / "long").mkdir()
    return tmp_path / "long"


def test_large_kev_catalogue_is_never_partially_loaded(spark, folder, tmp_path):
    catalogue = as_bytes(
        {
            "vulnerabilities": [{"cveID": cve(n)} for n in range(200)],
            "catalogVersion": "last",
        }
    )
    files = {
        "sound": catalogue,
        "cut": catalogue[:-2],
        "latin": catalogue.replace(b"0100", b"\xe9"),
        "blank": b"",
    }
    for name, content in files.items():
        (folder / f"{name}.json").write_bytes(content)
    entries_df = scan_kev_catalogues(spark, str(folder), str(tmp_path / "damaged"))
    assert column_by_key(entries_df, "entry_position", "cve_id") == {
        n: cve(n) for n in range(200)
    }
    assert {row.catalog_version for row in entries_df.collect()} == {"last"}
    errors_by_path = column_by_key(
        spark.read.parquet(str(tmp_path / "damaged")), "download", "problem"
    )
    expected_errors = {"cut": "bad_json", "latin": "bad_utf8", "blank": "bad_json"}
    assert {
        Path(path).stem: error for path, error in errors_by_path.items()
    } == expected_errors


def test_large_yearly_bundle_is_never_partially_loaded(folder, warehouse):
    bundle = as_bytes([cve_record(cve(n)) if n % 7 else [n] for n in range(100)])
    (folder / "2099.json").write_bytes(bundle)
    (folder / "cut.json").write_bytes(bundle[:-1])
    records_df = load_json_bundles(str(folder), warehouse, RUN_DATE)
    assert column_by_key(records_df, "record_position", "Mitre_CVE_ID") == {
        n: cve(n) for n in range(100) if n % 7
    }
    assert column_by_key(warehouse.damaged_downloads(), "download", "problem") == {
        "cut": "bad_json"
    }
