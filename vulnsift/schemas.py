"""Explicit schemas for the landed tables. With no schema inference, loading a table does not scan any data."""

NVD_METRIC_LISTS = (
    "cvssMetricV40",
    "cvssMetricV4",
    "cvssMetricV31",
    "cvssMetricV30",
    "cvssMetricV2",
)

# otherKeys holds any publisher-supplied keys beyond the four typed fields. Some tables may not have it.
_NVD_METRIC = """STRUCT<
    source: STRING,
    type: STRING,
    cvssData: STRUCT<
        version: STRING, vectorString: STRING, baseScore: DOUBLE, baseSeverity: STRING, otherKeys: MAP<STRING, STRING>
    >
>"""
_FILE_SCHEMA = "file_path STRING, content BINARY"
_ENVELOPE_SCHEMA = "sha STRING, byte_size BIGINT, content STRING"

TABLE_SCHEMAS = {
    "nvd_entries": f"""
        entry_id BIGINT, run_date DATE, fetch_id BIGINT, start_index BIGINT, total_results BIGINT,
        cve_id STRING, source_identifier STRING, published STRING, last_modified STRING, vuln_status STRING,
        descriptions ARRAY<STRUCT<lang: STRING, value: STRING>>,
        metrics STRUCT<{", ".join(f"{name}: ARRAY<{_NVD_METRIC}>" for name in NVD_METRIC_LISTS)}>,
        refs ARRAY<STRUCT<url: STRING, tags: ARRAY<STRING>>>,
        weaknesses ARRAY<STRUCT<description: ARRAY<STRUCT<value: STRING>>>>,
        configurations STRING
    """,
    "nvd_cvss_extras": "extra_id BIGINT, entry_id BIGINT, metric_key STRING, metric_position INT, cvss_json STRING",
    "mitre_files": _FILE_SCHEMA,
    "kev_entries": """
        kev_entry_id BIGINT, catalog_version STRING, cve_id STRING, vendor_project STRING, product STRING,
        date_added STRING, due_date STRING, known_ransomware_campaign_use STRING
    """,
    "epss_scores": "line_id BIGINT, file_name STRING, cve STRING, epss DOUBLE, percentile DOUBLE",
    "exploitdb_rows": """
        exploit_id BIGINT, file_path STRING, description STRING, date_published STRING, author STRING,
        exploit_type STRING, platform STRING, verified INT, codes STRING
    """,
    "metasploit_blobs": _ENVELOPE_SCHEMA,
    "nuclei_blobs": _ENVELOPE_SCHEMA,
    "github_notes": "file_path STRING, content STRING",
    "project_zero_tree": "tree_path STRING, node_type STRING, sha STRING, byte_size BIGINT",
    "vulncheck_archives": _FILE_SCHEMA,
    "watchlist": "watch_id BIGINT, team_id BIGINT, asset_id BIGINT, cve_id STRING, listed_at TIMESTAMP_NTZ",
    "scoring_inputs": """
        row_id BIGINT, cve_id STRING,
        nvd_vectorstring STRING, nvd_version STRING, nvd_vulnerability_status STRING,
        nvd_has_reference BOOLEAN, nvd_patch BOOLEAN,
        mitre_vectorstring STRING, mitre_version STRING, mitre_report_state STRING, mitre_references STRING,
        kev INT, ransomware_affiliation INT, epss_above_threshold BOOLEAN, exploitdb INT, metasploit_module INT,
        poc_in_github INT, google_project_zero INT, nuclei INT, vulncheck_kev INT, mitre_packetstorm BOOLEAN
    """,
}
