"""Write, audit and publish the reports for one or more dates."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from vulnsift.frames import aggregate, extend
from vulnsift.functions.cvss.severity import or_unscored
from vulnsift.operators import nvd, reports
from vulnsift.operators.mentions import MENTION_FEEDS
from vulnsift.operators.widening import widen
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.session import checkpoint, run_concurrently
from vulnsift.sources.dated_table import Draft
from vulnsift.sources.tables import LandedTables
from vulnsift.sources.warehouse import Warehouse

# SQL predicate per feed, true for the full report rows that the feed contributed to.
_FEED_PRESENCE_CONDITIONS = {
    "nvd": "CVE_TrueUp_Missing != 'NVD'",
    "mitre": "CVE_TrueUp_Missing != 'MITRE'",
    "kev": "KEV = 1",
    "epss": "EPSS_Date IS NOT NULL",
    **{feed.name: f"{feed.signal} = 1" for feed in MENTION_FEEDS},
}


@dataclass(frozen=True)
class ReportSummary:
    """Empty feeds and CVE counts by severity for one report date."""

    empty_feeds: list[str]
    base_severities: dict[str, int]
    temporal_severities: dict[str, int]


def _build_summary(rows: Sequence[Row]) -> ReportSummary:
    base_counts = Counter()
    temporal_counts = Counter()
    for row in rows:
        base_counts[row.base] += row.n_cves
        temporal_counts[row.temporal] += row.n_cves
    empty_feeds = [
        feed
        for bit, feed in enumerate(_FEED_PRESENCE_CONDITIONS)
        if not any(row.feeds >> bit & 1 for row in rows)
    ]
    return ReportSummary(
        empty_feeds,
        dict(base_counts.most_common()),
        dict(temporal_counts.most_common()),
    )


def summarise(report_df: DataFrame, dates: Sequence[date]) -> dict[date, ReportSummary]:
    """Summarise the full report for each date. Collects at most 36 rows per date, one per severity pair."""
    mask = " + ".join(
        f"IF({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(_FEED_PRESENCE_CONDITIONS.values())
    )
    severity_df = extend(
        report_df,
        base=or_unscored("base_severity"),
        temporal=or_unscored("temporal_severity"),
    )
    rows = aggregate(
        severity_df,
        "report_date",
        "base",
        "temporal",
        n_cves="count(*)",
        feeds=f"bit_or({mask})",
    ).collect()
    return {
        day: _build_summary([row for row in rows if row.report_date == day])
        for day in dates
    }


@dataclass(frozen=True)
class ReportSet:
    """The full report, the partial report and its CSV export, staged but not necessarily published."""

    full: Draft
    partial: Draft
    export: Draft
    summaries: dict[date, ReportSummary]

    def publish(self, report_date: date) -> None:
        """Publish one date's reports. The full report is published last, so if it is visible, all of them are."""
        for draft in (self.export, self.partial, self.full):
            draft.publish(report_date)


def write_derived_reports(full_draft: Draft, warehouse: Warehouse) -> ReportSet:
    """Stage the derived reports and compute the summaries, reading the staged full report to avoid scoring twice."""
    report_df = full_draft.read()
    dates = list(full_draft.folders)
    partial_df = reports.build_partial_report(report_df, "report_date")
    results = run_concurrently(
        warehouse.spark,
        lambda: warehouse.partial_reports.stage(partial_df, *dates),
        lambda: warehouse.partial_reports_csv.stage(partial_df, *dates),
        lambda: summarise(report_df, dates),
    )
    return ReportSet(full_draft, *results)


def publish_wide_report(
    report_df: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    landed_tables: LandedTables | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish one date's stored full report with a flat schema and a column per CVSS key in either catalogue.

    If ``landed_tables`` includes ``nvd_cvss_extras``, the keys in that table also become columns.
    """
    if landed_tables and landed_tables.has("nvd_cvss_extras"):
        entries_df = landed_tables.table("nvd_entries")
        extras_df = landed_tables.table("nvd_cvss_extras")
        report_df = checkpoint(
            nvd.with_extra_cvss_keys(report_df, entries_df, extras_df, policy)
        )
    wide_table = widen(reports.nested_columns_to_json(report_df), "NVD_", "Mitre_")
    return warehouse.wide_reports.write(wide_table.rows, run_date)
