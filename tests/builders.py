"""Row builders for the landed tables, with sensible defaults. All ids, texts and URLs are synthetic."""

import base64
import io
import json
import zipfile
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vulnsift.schemas import TABLE_SCHEMAS

RUN_DATE = date(2025, 3, 7)
ARCHIVE_MEMBER = "vulncheck_known_exploited_vulnerabilities.json"

V2_HIGH = "AV:N/AC:L/Au:N/C:P/I:P/A:P"
V3_CRITICAL = "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H"
V4_CRITICAL = "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N"


def march(day: int) -> date:
    return date(2025, 3, day)


def cve(serial: int) -> str:
    return f"CVE-2099-{serial:04}"


def _arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with a landed table's schema. Missing fields default to null."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table_name]).coalesce(2)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every landed table as Parquet, leaving unspecified tables empty. Requires an active Spark session."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def column_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_col``, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def cvss_metric(
    vector: str | None = V3_CRITICAL,
    version: str | None = "3.1",
    kind: str | None = "Primary",
    **fields,
) -> dict:
    return {
        "type": kind,
        "cvssData": {"version": version, "vectorString": vector, **fields},
    }


def nvd_entry(
    entry_id: int, cve_id: str | None, run_date: date = RUN_DATE, **fields
) -> dict:
    defaults = dict(
        fetch_id=1,
        start_index=0,
        last_modified=f"{run_date}T00:00:00.000",
        vuln_status="Analyzed",
        metrics={"cvssMetricV31": [cvss_metric()]},
    )
    return dict(defaults, entry_id=entry_id, cve_id=cve_id, run_date=run_date, **fields)


def as_bytes(content) -> bytes:
    if isinstance(content, bytes):
        return content
    return (content if isinstance(content, str) else json.dumps(content)).encode()


def file_row(file_path: str, content) -> dict:
    return {"file_path": file_path, "content": as_bytes(content)}


def cve_record(cve_id, state: str | None = "PUBLISHED", **cna) -> dict:
    return {
        "cveMetadata": {"cveId": cve_id, "state": state},
        "containers": {"cna": cna},
    }


def cve_record_file(cve_id: str, state: str = "PUBLISHED", **cna) -> dict:
    return file_row(f"2099/0xxx/{cve_id}.json", cve_record(cve_id, state, **cna))


def envelope(sha: str, content) -> dict:
    return {"sha": sha, "content": base64.encodebytes(as_bytes(content)).decode()}


def zip_content(content, member: str = ARCHIVE_MEMBER) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(member, as_bytes(content))
    return buffer.getvalue()


def kev_entry(
    kev_entry_id: int,
    cve_id: str | None,
    catalog_date: date = march(1),
    ransomware: str | None = "Unknown",
):
    return dict(
        kev_entry_id=kev_entry_id,
        cve_id=cve_id,
        catalog_version=f"{catalog_date:%Y.%m.%d}",
        known_ransomware_campaign_use=ransomware,
    )


def epss_line(
    line_id: int,
    cve_id: str | None,
    score: float | None,
    day: date = RUN_DATE,
    percentile=0.5,
) -> dict:
    return dict(
        line_id=line_id,
        cve=cve_id,
        epss=score,
        percentile=percentile,
        file_name=f"epss_scores-{day}.csv.gz",
    )


def note(cve_id: str) -> dict:
    return {
        "file_path": f"2099/{cve_id}.md",
        "content": f"#### Github\n- https://code.example/someone/{cve_id}\n",
    }


def minimal_feeds() -> dict[str, list[dict]]:
    """Build ten feeds for 6 and 7 March. CVE 1 has all ten signals, CVE 2 has none, and CVE 3 is in only one feed."""
    exploit_refs = [{"url": "https://packetstorm.example/files/1"}]
    return {
        "nvd_entries": [
            nvd_entry(1, cve(1), march(6)),
            nvd_entry(2, cve(2), march(6)),
            nvd_entry(
                3,
                cve(2),
                march(7),
                refs=[{"url": "https://vendor.example/fix", "tags": ["Patch"]}],
            ),
        ],
        "mitre_files": [cve_record_file(cve(1), references=exploit_refs)],
        "kev_entries": [kev_entry(1, cve(1), ransomware="Known")],
        "epss_scores": [epss_line(1, cve(1), 0.9, march(6))],
        "exploitdb_rows": [
            {"exploit_id": 1, "codes": cve(1)},
            {"exploit_id": 2, "codes": cve(3)},
        ],
        "metasploit_blobs": [envelope("a", {"module": {"references": [cve(1)]}})],
        "nuclei_blobs": [envelope("b", {"ID": cve(1)})],
        "github_notes": [note(cve(1))],
        "project_zero_tree": [{"tree_path": f"2099/{cve(1)}.md"}],
        "vulncheck_archives": [file_row("list.zip", zip_content([{"cve": [cve(1)]}]))],
    }
