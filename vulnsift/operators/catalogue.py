"""Merge the two catalogues and the eight intelligence feeds into one row per CVE.

This is a full outer join of ten tables, most with duplicate ids. Chained joins would reshuffle increasingly wide rows
at every step, so the inputs are unioned and aggregated instead: a single shuffle, with duplicates and hot keys already
reduced by map-side aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, project, union_by_name
from vulnsift.functions.sql import let, literal, lookup, inline_structs, struct
from vulnsift.operators import epss
from vulnsift.operators.mentions import MENTION_FEEDS
from vulnsift.policy import EPSS_THRESHOLD, SIGNALS

# Maps each catalogue column, in report order, to the struct it is packed into for the shuffle. Catalyst prunes a struct
# from the scan and shuffle if none of its columns is used. The unprefixed columns identify the selected entry and file.
NVD_COLUMNS = {
    "NVD_Source_Identifier": "nvd_details",
    "NVD_Date_Published": "nvd_details",
    "NVD_Date_Updated": "nvd_details",
    "NVD_Vulnerability_Status": "nvd",
    "NVD_Description": "nvd_text",
    "NVD_Reference_Urls": "nvd_details",
    "NVD_CPEs": "nvd_products",
    "NVD_CWEs": "nvd_weaknesses",
    "NVD_Patch": "nvd",
    "NVD_has_reference": "nvd",
    "NVD_version": "nvd",
    "NVD_vectorString": "nvd",
    "NVD_baseScore": "nvd_details",
    "NVD_baseSeverity": "nvd_details",
    "NVD_otherKeys": "nvd_details",
    "run_date": "nvd_details",
    "entry_id": "nvd_details",
}
MITRE_COLUMNS = {
    "Mitre_Date_Published": "mitre_details",
    "Mitre_Date_Updated": "mitre_details",
    "Mitre_Description": "mitre_text",
    "Mitre_Problem_Description": "mitre_details",
    "Mitre_References": "mitre",
    "Mitre_Assigner_Org": "mitre_assigner",
    "Mitre_Impacted_Product": "mitre_details",
    "Mitre_Impacted_Product_Versions": "mitre_details",
    "Mitre_Report_State": "mitre",
    "Mitre_Replaced_By": "mitre_details",
    "Mitre_PacketStorm": "mitre",
    "Mitre_version": "mitre",
    "Mitre_vectorString": "mitre",
    "Mitre_baseScore": "mitre_details",
    "Mitre_baseSeverity": "mitre_details",
    "Mitre_otherKeys": "mitre_details",
    "file_path": "mitre_details",
}

_MISSING_SIDE = """CASE
    WHEN in_nvd AND in_mitre THEN ''
    WHEN in_nvd THEN 'MITRE'
    WHEN in_mitre THEN 'NVD'
END"""


@dataclass(frozen=True)
class Evidence:
    """The input tables for one day. Each may contain duplicate ids.

    Attributes:
        nvd: Flattened NVD rows.
        mitre: Flattened MITRE records.
        kev: The listings of one KEV edition.
        epss: The score lines of one EPSS file, with their score date.
        mentions: Rows of ``(feed, CVE_ID)`` from the six mention feeds.
    """

    nvd: DataFrame
    mitre: DataFrame
    kev: DataFrame
    epss: DataFrame
    mentions: DataFrame


@dataclass(frozen=True)
class _MergeSource:
    """One merge input, with its pre-shuffle projection, per-CVE aggregations and output columns."""

    rows: DataFrame
    sent: dict[str, str]
    reduced: dict[str, str]
    columns: dict[str, str]


def _build_catalogue_source(
    df: DataFrame,
    name: str,
    id_col: str,
    groups: dict[str, str],
    agg_func: str,
    rank_expr: str,
) -> _MergeSource:
    structs = {
        group: struct(**{col: col for col in groups if groups[col] == group})
        for group in groups.values()
    }
    return _MergeSource(
        df,
        sent={"CVE_ID": id_col, f"{name}_rank": rank_expr, **structs},
        reduced={f"in_{name}": f"count({name}_rank) > 0"}
        | {group: f"{agg_func}({group}, {name}_rank)" for group in structs},
        columns={column: f"{group}.{column}" for column, group in groups.items()},
    )


def _build_catalogue_sources(nvd: DataFrame, mitre: DataFrame) -> list[_MergeSource]:
    return [
        _build_catalogue_source(
            nvd,
            "nvd",
            "NVD_CVE_ID",
            NVD_COLUMNS,
            "max_by",
            "struct(run_date, entry_id)",
        ),
        _build_catalogue_source(
            mitre, "mitre", "Mitre_CVE_ID", MITRE_COLUMNS, "min_by", "file_path"
        ),
    ]


def _build_kev_source(listings: DataFrame) -> _MergeSource:
    return _MergeSource(
        listings,
        sent={
            "CVE_ID": "CVE_ID",
            "kev_rank": "kev_entry_id",
            "ransomware": "Ransomware_Affiliation",
        },
        reduced={"ransomware": "min_by(ransomware, kev_rank)"},
        columns={
            "KEV": "int(ransomware IS NOT NULL)",
            "Ransomware_Affiliation": "coalesce(ransomware, 0)",
        },
    )


def _build_epss_source(lines: DataFrame, threshold: float) -> _MergeSource:
    return _MergeSource(
        lines,
        sent={
            "CVE_ID": "CVE_ID",
            "epss_rank": "line_id",
            "epss_line": "struct(EPSS, percentile, score_date)",
        },
        reduced={"epss_line": "min_by(epss_line, epss_rank)"},
        columns={
            "EPSS_Above_Threshold": f"int({epss.above('epss_line.EPSS', threshold)})",
            "EPSS": "epss_line.EPSS",
            "EPSS_Percentile": epss.format_percent("epss_line.percentile"),
            "EPSS_Date": "epss_line.score_date",
        },
    )


def _build_mention_source(mentions: DataFrame) -> _MergeSource:
    bitmasks = {feed.name: 1 << position for position, feed in enumerate(MENTION_FEEDS)}
    return _MergeSource(
        mentions,
        sent={"CVE_ID": "CVE_ID", "mentioned_by": lookup("feed", bitmasks)},
        reduced={"mentioned_by": "coalesce(bit_or(mentioned_by), 0)"},
        columns={
            feed.signal: f"int(mentioned_by & {bitmasks[feed.name]} > 0)"
            for feed in MENTION_FEEDS
        },
    )


def _merge(
    sources: Sequence[_MergeSource], extra_keys: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    unioned = union_by_name(
        project(source.rows, *extra_keys, **source.sent) for source in sources
    )
    agg_exprs = {
        name: sql for source in sources for name, sql in source.reduced.items()
    }
    columns = {name: sql for source in sources for name, sql in source.columns.items()}
    return aggregate(unioned, "CVE_ID", *extra_keys, **agg_exprs), columns


def reconcile(nvd: DataFrame, mitre: DataFrame) -> DataFrame:
    """Return one row per id in either flattened catalogue. ``CVE_TrueUp_Missing`` names the catalogue that lacks it.

    Both inputs are deduplicated by id, keeping whole rows: the latest for NVD and the smallest file path for MITRE.
    """
    merged, columns = _merge(_build_catalogue_sources(nvd, mitre), ())
    return project(merged, "CVE_ID", CVE_TrueUp_Missing=_MISSING_SIDE, **columns)


def _with_signals(
    merged: DataFrame, columns: dict[str, str], *passthrough_cols: str
) -> DataFrame:
    columns = columns | {
        "Mitre_PacketStorm": f"int({columns['Mitre_PacketStorm']} IS TRUE)"
    }
    signals = {name: columns.pop(name) for name in SIGNALS}
    return project(
        merged,
        "CVE_ID",
        *passthrough_cols,
        CVE_TrueUp_Missing=_MISSING_SIDE,
        **signals,
        **columns,
    )


def _build_merge_sources(evidence: Evidence, threshold: float) -> list[_MergeSource]:
    return [
        *_build_catalogue_sources(evidence.nvd, evidence.mitre),
        _build_kev_source(evidence.kev),
        _build_epss_source(evidence.epss, threshold),
        _build_mention_source(evidence.mentions),
    ]


def enrich(evidence: Evidence, threshold: float = EPSS_THRESHOLD) -> DataFrame:
    """Return the reconciled catalogue with the ten signals as 0/1 flags and the EPSS score.

    Ids that appear only in a feed are included, with a null ``CVE_TrueUp_Missing``.
    """
    return _with_signals(*_merge(_build_merge_sources(evidence, threshold), ()))


def enrich_for_dates(
    evidence: Evidence, report_dates: Sequence[date], threshold: float = EPSS_THRESHOLD
) -> DataFrame:
    """Compute `enrich` per ``report_date``. NVD, KEV and EPSS rows list the dates they apply to in ``report_dates``.

    Those three are first deduplicated to one version per CVE and run, edition or file, so the number of days bounds the
    version count. Versions are then merged per CVE with the undated sources, and exploded by date after that shuffle.
    """
    sources = nvd, mitre, kev, epss_source, mentions = _build_merge_sources(
        evidence, threshold
    )
    versioned_cols = [
        name for source in (nvd, kev, epss_source) for name in source.reduced
    ]
    ranked_nvd = replace(nvd, reduced=nvd.reduced | {"newest": "max(nvd_rank)"})
    versions = {
        name: struct(days="report_dates", newest="newest", value=name)
        for name in versioned_cols
    }
    history = _MergeSource(
        _merge([ranked_nvd, kev, epss_source], ["report_dates"])[0],
        sent={"CVE_ID": "CVE_ID"}
        | {name: f"IF({name} IS NULL, NULL, {sql})" for name, sql in versions.items()},
        reduced={name: f"collect_list({name})" for name in versioned_cols},
        columns={},
    )
    exploded = extend(
        _merge([history, mitre, mentions], ())[0],
        report_date=f"explode({literal(list(report_dates))})",
    )

    latest_expr = "get(usable, int(coalesce(array_position(usable.newest, array_max(usable.newest)), 1)) - 1).value"
    filter_template = "filter({}, version -> array_contains(version.days, report_date))"
    as_of_exprs = {
        name: let("usable", filter_template.format(name), latest_expr)
        for name in versioned_cols
    }
    merged = exploded.selectExpr(
        f"* EXCEPT ({', '.join(versioned_cols)})",
        inline_structs([struct(**as_of_exprs)]),
    )
    known_cves = merged.filter(
        "in_nvd OR in_mitre OR mentioned_by > 0 OR ransomware IS NOT NULL OR epss_line IS NOT NULL"
    )
    return _with_signals(
        known_cves,
        {name: sql for source in sources for name, sql in source.columns.items()},
        "report_date",
    )


def build_mention_flags(mentions: DataFrame) -> DataFrame:
    """Return one row per mentioned id, with a 0/1 flag for each of the six mention feeds."""
    merged, columns = _merge([_build_mention_source(mentions)], ())
    return project(merged, "CVE_ID", **columns)


def union_feed_cve_ids(
    kev: DataFrame, epss_lines: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Union all eight intelligence feeds into ``(feed, CVE_ID, data_date)`` rows, keeping duplicates."""
    return union_by_name(
        [
            project(kev, "CVE_ID", "data_date", feed="'kev'"),
            project(epss_lines, "CVE_ID", data_date="score_date", feed="'epss'"),
            mentions,
        ]
    )
