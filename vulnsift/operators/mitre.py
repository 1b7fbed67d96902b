"""Flatten the tree of nested CVE record files, read as ``(file_path, content)`` rows, into the MITRE table."""

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, first_per_key, parse_json_files, project
from vulnsift.functions import paths
from vulnsift.functions.cvss.keys import split_cvss_keys
from vulnsift.functions.decoding import (
    file_status,
    json_string,
    transform_json,
    with_empty_strings,
)
from vulnsift.functions.nested import map_from_entries_keep_last
from vulnsift.functions.sql import let, literal, struct
from vulnsift.operators.widening import WideTable

# CVSS versions in order of precedence within a single element of a record's metrics.
_CVSS_VERSIONS = ("cvssV4_0", "cvssV3_1", "cvssV3_0", "cvssV2_0")

# IDs are parsed as VARIANT so that numbers and arrays are not coerced to string IDs.
_CVE_ID = json_string("value.cveMetadata.cveId")
_RECORD_ID_SCHEMA = "STRUCT<cveMetadata: STRUCT<cveId: VARIANT>>"
RECORD_SCHEMA = f"""STRUCT<
    cveMetadata: STRUCT<
        cveId: VARIANT, state: STRING, datePublished: STRING, dateUpdated: STRING, assignerShortName: STRING
    >,
    containers: STRUCT<cna: STRUCT<
        descriptions: ARRAY<STRUCT<value: STRING>>,
        problemTypes: ARRAY<STRUCT<descriptions: ARRAY<STRUCT<description: STRING>>>>,
        references: ARRAY<STRUCT<url: STRING>>,
        metrics: ARRAY<STRUCT<{", ".join(f"{name}: MAP<STRING, STRING>" for name in _CVSS_VERSIONS)}>>,
        affected: ARRAY<STRUCT<product: STRING, versions: ARRAY<STRUCT<version: STRING, status: STRING>>>>,
        replacedBy: ARRAY<VARIANT>
    >>
>"""

_IS_EXPLOIT_PAGE = """contains(url, 'packetstorm')
    AND (contains(url, 'exploit') OR contains(url, '/files/'))
    AND NOT contains(url, 'advisories')"""
_VERSION_LABEL = "concat(coalesce(item.version, 'Unspecified'), ' (', coalesce(item.status, 'No status'), ')')"


def audit_files(files: DataFrame) -> DataFrame:
    """Return the ``file_status`` and ``byte_size`` of every JSON file, including those in the root directory."""
    return project(
        files.filter(paths.is_json_file("file_path")),
        "file_path",
        file_status=file_status("content"),
        byte_size="bigint(length(content))",
    )


def identify_files(files: DataFrame) -> DataFrame:
    """Return every record file with its ``file_status`` and ``cve_id`` (null if missing)."""
    parsed = parse_json_files(
        files.filter(paths.is_record_file("file_path")), _RECORD_ID_SCHEMA, _CVE_ID
    )
    return project(parsed, "* EXCEPT (value)", cve_id="nullif(value, '')")


def _flat_record_expr() -> str:
    meta = "value.cveMetadata"
    cna = "value.containers.cna"
    versions = f"array_join(transform(get({cna}.affected, 0).versions, item -> {_VERSION_LABEL}), '; ')"
    flat_record = struct(
        Mitre_CVE_ID=_CVE_ID,
        Mitre_Date_Published=f"coalesce({meta}.datePublished, 'Unknown Date Published')",
        Mitre_Date_Updated=f"coalesce({meta}.dateUpdated, 'Unknown Date Updated')",
        Mitre_Description=f"coalesce(get({cna}.descriptions, 0).value, '')",
        Mitre_Problem_Description=f"coalesce(get(get({cna}.problemTypes, 0).descriptions, 0).description, '')",
        Mitre_References=f"coalesce(array_join({cna}.references.url, '; '), '')",
        Mitre_Assigner_Org=f"coalesce({meta}.assignerShortName, 'Unknown Assigner Org')",
        Mitre_Impacted_Product=f"coalesce(get({cna}.affected, 0).product, 'Unknown Product')",
        Mitre_Impacted_Product_Versions=f"coalesce({versions}, 'No versions available')",
        Mitre_Report_State=f"coalesce({meta}.state, '')",
        Mitre_Replaced_By=f"coalesce({json_string(f'get({cna}.replacedBy, 0)')}, '')",
        Mitre_PacketStorm=f"exists({cna}.references.url, url -> {_IS_EXPLOIT_PAGE}) IS TRUE",
        **{f"Mitre_{key}": value for key, value in split_cvss_keys("cvss").items()},
    )
    preferred_cvss = f"coalesce({', '.join(f'item.{name}' for name in _CVSS_VERSIONS)})"
    chosen_metric = (
        f"get(array_compact(transform({cna}.metrics, item -> {preferred_cvss})), 0)"
    )
    return let(
        "cvss", map_from_entries_keep_last(f"map_entries({chosen_metric})"), flat_record
    )


def flatten_files(files: DataFrame) -> DataFrame:
    """Return one flat ``Mitre_`` row per record with an ID, and one row of nulls per undecodable file.

    ``file_status`` distinguishes the two, so a single pass yields both the table and the list of skipped files.
    """
    parsed = parse_json_files(
        files.filter(paths.is_record_file("file_path")),
        RECORD_SCHEMA,
        _flat_record_expr(),
    )
    filtered = parsed.filter("file_status != 'valid' OR value.Mitre_CVE_ID != ''")
    return filtered.selectExpr("file_path", "file_status", "value.*")


def records(flattened: DataFrame) -> DataFrame:
    """Select the valid MITRE records from the output of `flatten_files`. IDs are not deduplicated across files."""
    return flattened.filter("file_status = 'valid'").drop("file_status")


def select_skipped_files(flattened: DataFrame) -> DataFrame:
    """Return ``(feed, download, problem)`` for each undecodable file in the output of `flatten_files`."""
    skipped = flattened.filter("file_status != 'valid'")
    return project(skipped, feed="'mitre'", download="file_path", problem="file_status")


def one_per_cve(table: DataFrame) -> DataFrame:
    """Deduplicate records by CVE ID, keeping the one whose file path sorts first."""
    return first_per_key(table, ["Mitre_CVE_ID"], "file_path")


def unpack_bundles(bundled: DataFrame) -> DataFrame:
    """Convert bundled records back to ``(file_path, content)`` rows so the file tree operators can read them."""
    return project(
        bundled.filter("file_status = 'valid'"), "file_path", content="binary(record)"
    )


def parse_json_arrays(parts: DataFrame) -> DataFrame:
    """Parse ``content`` into ``file_status`` and ``objects``: each element's JSON text, or null for non-objects."""
    element_shapes = let(
        "outline",
        with_empty_strings("string(content)"),
        transform_json("outline", "ARRAY<STRING>"),
    )
    return project(
        parse_json_files(parts, "ARRAY<STRING>"),
        "* EXCEPT (content, value)",
        objects=f"zip_with(value, {element_shapes}, (element, shape) -> IF(startswith(shape, '{{'), element, NULL))",
    )


def explode_json_arrays(parts: DataFrame) -> DataFrame:
    """Explode the output of `parse_json_arrays`, deriving ``bundle`` from the path (``2024.json`` gives ``2024``).

    Each element yields a row with its ``record_position`` and, for objects, its JSON text in ``record``. An empty
    array yields one row. A file that is not exactly one JSON array yields one row with ``problem`` set.
    """
    validated = project(
        parts,
        "first_position",
        bundle="left(file_path, length(file_path) - length('.json'))",
        problem="CASE WHEN file_status != 'valid' THEN file_status WHEN objects IS NULL THEN 'no_array' END",
        objects="IF(file_status = 'valid', objects, NULL)",
    )
    elements = validated.selectExpr(
        "* EXCEPT (objects)", "posexplode_outer(objects) AS (part_position, record)"
    )
    return project(
        elements,
        "bundle",
        "problem",
        "record",
        record_position="first_position + part_position",
    )


def elements_to_files(elements: DataFrame) -> DataFrame:
    """Convert each record to a ``(file_path, content)`` row, building the path from its bundle and position."""
    path = "format_string('%s/%010d.json', bundle, record_position)"
    return project(
        elements.filter("record IS NOT NULL"), file_path=path, content="binary(record)"
    )


def with_bundle_position(table: DataFrame) -> DataFrame:
    """Parse the paths built by `elements_to_files` back into ``bundle`` and ``record_position``."""
    file_name = paths.file_name("file_path")
    return table.selectExpr(
        f"left(file_path, length(file_path) - length({file_name}) - 1) AS bundle",
        f"bigint(substring_index({file_name}, '.', 1)) AS record_position",
        "* EXCEPT (file_path)",
    )


def summarise_bundles(bundled: DataFrame) -> DataFrame:
    """Count bundled files, skipped files and distinct CVEs per ``bundle``."""
    return aggregate(
        bundled,
        "bundle",
        n_bundled="count_if(file_status = 'valid')",
        n_skipped="count_if(file_status != 'valid')",
        n_cves="count(DISTINCT cve_id)",
    )


def count_populated_columns(wide: WideTable) -> DataFrame:
    """Count non-null values per year folder and CVSS column of the wide MITRE table."""
    # Column names come from the data, so replace them with safe aliases before using them in expressions.
    aliases = {name: f"c{position}" for position, name in enumerate(wide.rows.columns)}
    rows = extend(
        wide.rows.toDF(*aliases.values()), bundle=paths.top_folder(aliases["file_path"])
    )
    not_null_exprs = ", ".join(
        f"{aliases[name]} IS NOT NULL" for name in wide.cvss_columns.values()
    )
    cells = rows.selectExpr(
        "bundle",
        f"posexplode(CAST(array({not_null_exprs}) AS ARRAY<BOOLEAN>)) AS (position, filled)",
    )
    non_null_counts = aggregate(
        cells.filter("filled"), "bundle", "position", n_filled="count(*)"
    )

    names = f"CAST({literal(list(wide.cvss_columns))} AS ARRAY<STRING>)"
    bundle_columns = aggregate(rows, "bundle", n_rows="count(*)").selectExpr(
        "*", f"posexplode({names}) AS (position, name)"
    )
    joined = bundle_columns.join(non_null_counts, ["bundle", "position"], "left")
    return project(
        joined,
        "bundle",
        column_name="name",
        n_rows="n_rows",
        n_filled="coalesce(n_filled, 0)",
    )
