"""Build the published reports and summarise re-scored reports that have one row per CVE."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from vulnsift.days import compare_with_previous
from vulnsift.frames import aggregate, extend, project, count_by_variant, union_by_name
from vulnsift.functions.cvss.severity import SEVERITIES, is_urgent, or_unscored
from vulnsift.functions.dates import parse_leading_date
from vulnsift.functions.nested import explode_once
from vulnsift.functions.sql import literal, is_in, inline_structs, struct
from vulnsift.operators import mentions, nvd
from vulnsift.operators.ranking import with_global_rank
from vulnsift.operators.scoring import rescore
from vulnsift.policy import DEFAULT_POLICY, SIGNALS, Policy

# The partial report's columns in output order, using their names in the full report.
_PARTIAL_COLUMNS = (
    "CVE_ID",
    "base_severity",
    "base_score",
    "temporal_severity",
    "temporal_score",
    "exploit_maturity",
    "temporal_vector",
    *SIGNALS,
    "Sum_of_Flagging_Sources",
    "EPSS",
    "EPSS_Percentile",
    "cvss_version_used",
    "cvss_report_confidence",
    "cvss_has_reference",
    "NVD_Description",
    "Mitre_Description",
)


def build_full_report(
    enriched: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Re-score the enriched catalogue. For unscored CVEs, ``verdict`` gives the reason."""
    return rescore(enriched, policy).drop(
        "cvss_family", "maturity_level", "remediation_level", "confidence_level"
    )


def build_partial_report(report: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the 25 commonly used columns, followed by any ``extra_columns``."""
    return report.selectExpr(*_PARTIAL_COLUMNS, *extra_columns).withColumnRenamed(
        "Mitre_PacketStorm", "PacketStorm"
    )


def nested_columns_to_json(report: DataFrame) -> DataFrame:
    """Serialise the full report's CWE array and reference URL map to JSON for consumers that need a flat schema."""
    nested_columns = ("NVD_Reference_Urls", "NVD_CWEs")
    return report.selectExpr(
        *(
            f"to_json({name}) AS {name}" if name in nested_columns else name
            for name in report.columns
        )
    )


def count_by_severity(report: DataFrame) -> DataFrame:
    """Count CVEs per base severity and per temporal severity, ranked by descending count in ``place``."""
    severity_structs = [
        struct(kind=literal(kind), severity=or_unscored(f"{kind}_severity"))
        for kind in ("base", "temporal")
    ]
    counts = aggregate(
        report.selectExpr(inline_structs(severity_structs)),
        "kind",
        "severity",
        n_cves="count(*)",
    )
    return extend(
        counts,
        place="row_number() OVER (PARTITION BY kind ORDER BY n_cves DESC, severity)",
    )


def compute_severity_totals(
    report: DataFrame, severities: Sequence[str] = SEVERITIES
) -> DataFrame:
    """Count CVEs per severity before and after re-scoring, including severities with no CVEs."""
    return count_by_variant(
        project(
            report,
            before=or_unscored("base_severity"),
            after=or_unscored("temporal_severity"),
        ),
        [dict(severity=severity) for severity in severities],
        n_base="kind.before = severity",
        n_temporal="kind.after = severity",
    )


def severity_shift(report: DataFrame) -> DataFrame:
    """Count scored CVEs per severity before and after re-scoring, and compute the percentage change."""
    return extend(
        compute_severity_totals(report),
        pct_change="try_divide(100D * (n_temporal - n_base), n_base)",
    )


def compute_severity_trend(reports: DataFrame) -> DataFrame:
    """Count CVEs and their signals per ``report_date`` and temporal severity."""
    return aggregate(
        project(
            reports,
            "report_date",
            "Sum_of_Flagging_Sources",
            temporal_severity=or_unscored("temporal_severity"),
        ),
        "report_date",
        "temporal_severity",
        n_cves="count(*)",
        n_signals="sum(Sum_of_Flagging_Sources)",
    )


def diff_reports(reports: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return the CVEs added, removed, or changed in temporal vector or score between two ``report_date`` values."""
    comparison = compare_with_previous(
        reports.filter(is_in("report_date", [old_date, new_date])),
        [old_date, new_date],
        day="report_date",
        key="CVE_ID",
        value=struct(vector="temporal_vector", score="temporal_score"),
    )
    return project(
        comparison.filter("NOT old <=> new"),
        "CVE_ID",
        change_kind="""CASE
            WHEN old IS NULL THEN 'added'
            WHEN new IS NULL THEN 'removed'
            WHEN old.score IS NULL AND new.score IS NOT NULL THEN 'scored'
            WHEN old.score IS NOT NULL AND new.score IS NULL THEN 'unscored'
            WHEN new.score > old.score THEN 'raised'
            WHEN new.score < old.score THEN 'lowered'
            ELSE 'vector_only'
        END""",
        old_vector="old.vector",
        new_vector="new.vector",
        old_score="old.score",
        new_score="new.score",
    )


def summarise_weaknesses(report: DataFrame) -> DataFrame:
    """Return the total, flagged, known-exploited and scored CVE counts and the mean scores per CWE."""
    return aggregate(
        extend(report, cwe="explode(array_remove(array_distinct(NVD_CWEs), ''))"),
        "cwe",
        n_cves="count(*)",
        n_flagged="count_if(Sum_of_Flagging_Sources > 0)",
        n_kev="count_if(KEV = 1)",
        n_scored="count(temporal_score)",
        mean_base_score="avg(rint(base_score * 10)) / 10",
        mean_temporal_score="avg(rint(temporal_score * 10)) / 10",
    )


def rank_products(report: DataFrame) -> DataFrame:
    """Rank affected products by their number of urgent CVEs after re-scoring, then by known-exploited CVEs."""
    products = aggregate(
        nvd.explode_affected_products(
            report.filter("NVD_CPEs != '[]'"),
            "temporal_severity",
            "temporal_score",
            "KEV",
        ),
        "vendor",
        "product",
        n_cves="count(*)",
        n_urgent=f"count_if({is_urgent('temporal_severity')})",
        n_kev="count_if(KEV = 1)",
        max_temporal_score="max(temporal_score)",
    )
    return with_global_rank(products, "n_urgent", "n_kev", spread_by="vendor, product")


def compute_lead_times(
    snapshot: DataFrame, exploits: DataFrame, kev_edition: DataFrame
) -> DataFrame:
    """Compute the days from each NVD CVE's publication to its first indexed exploit and to its KEV listing."""
    exploit_date = parse_leading_date("date_published")
    events = union_by_name(
        [
            project(
                mentions.read_exploit_codes(exploits),
                CVE_ID=explode_once("cve_ids"),
                exploit_date=exploit_date,
            ),
            project(
                kev_edition,
                "CVE_ID",
                "kev_entry_id",
                kev_date=parse_leading_date("date_added"),
            ),
        ]
    )
    first_dates = aggregate(
        events,
        "CVE_ID",
        exploit_date="min(exploit_date)",
        kev_date="min_by(kev_date, kev_entry_id)",
    )
    published = project(
        snapshot,
        CVE_ID="NVD_CVE_ID",
        published_date=parse_leading_date("NVD_Date_Published"),
    )
    return extend(
        published.join(
            first_dates.filter("coalesce(exploit_date, kev_date) IS NOT NULL"), "CVE_ID"
        ),
        days_to_exploit="datediff(exploit_date, published_date)",
        days_to_kev="datediff(kev_date, published_date)",
    )
