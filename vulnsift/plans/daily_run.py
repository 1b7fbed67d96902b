"""The daily job and its backfill, which read ten feeds and produce one rescored row per CVE."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from vulnsift.days import dates_between
from vulnsift.operators import catalogue, mitre, reports
from vulnsift.operators.mentions import extract_mentions
from vulnsift.plans import evidence
from vulnsift.plans.feed_loads import (
    load_mention_findings,
    require_non_empty,
    require_rows,
    store_downloads,
)
from vulnsift.plans.mitre_load import snapshot_mitre
from vulnsift.plans.nvd_refresh import refresh_nvd, report_incomplete_fetches
from vulnsift.plans.publishing import ReportSet, write_derived_reports, summarise
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.session import checkpoint, run_concurrently
from vulnsift.sources.downloads import Downloads
from vulnsift.sources.tables import Feeds, LandedTables
from vulnsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

InputFormat = Literal["tables", "downloads"]
Step = Literal["snapshots_published", "full_report_written", "all_reports_written"]


def _open_feeds(
    spark: SparkSession,
    location: str,
    input_format: InputFormat,
    first_date: date,
    last_date: date,
) -> Feeds:
    match input_format:
        case "tables":
            return LandedTables(spark, location)
        case "downloads":
            return Downloads(spark, location, first_date, last_date)
    raise ValueError(
        f"input_format must be 'tables' or 'downloads', not {input_format!r}"
    )


def _store_evidence(
    feeds: Feeds, warehouse: Warehouse, run_date: date, policy: Policy
) -> catalogue.Evidence:
    """Parse each expensive feed once, write it to the warehouse, and return the run date's evidence read from there.

    Snapshots are published only after all ten feeds are confirmed to be non-empty.
    """

    def load_mentions() -> DataFrame:
        findings_by_feed = load_mention_findings(feeds, warehouse, run_date)
        require_rows(
            **{feed: extract_mentions([df]) for feed, df in findings_by_feed.items()}
        )
        return extract_mentions(findings_by_feed.values())

    staged_snapshots = []
    feed_dfs = run_concurrently(
        feeds.spark,
        lambda: refresh_nvd(
            feeds,
            warehouse,
            run_date,
            policy,
            catch_up=False,
            publish=staged_snapshots.append,
        ),
        lambda: snapshot_mitre(
            feeds, warehouse, run_date, publish=staged_snapshots.append
        ),
        lambda: require_non_empty("kev", evidence.kev_edition(feeds, run_date)),
        lambda: require_non_empty("epss", evidence.load_epss_lines(feeds, run_date)),
        load_mentions,
    )
    for snapshot in staged_snapshots:
        snapshot.publish()
    return catalogue.Evidence(*feed_dfs)


def _store_history(
    feeds: Feeds, warehouse: Warehouse, run_dates: list[date], policy: Policy
) -> catalogue.Evidence:
    """Load the evidence for multiple dates. Inputs skipped in undated feeds are recorded under the last date."""

    def load_mitre_records() -> DataFrame:
        flattened_df = checkpoint(mitre.flatten_files(feeds.table("mitre_files")))
        store_downloads(
            "mitre_files",
            mitre.select_skipped_files(flattened_df),
            warehouse,
            run_dates[-1],
        )
        return mitre.records(flattened_df)

    def check_nvd_fetches() -> None:
        if runs := evidence.load_nvd_calendar(feeds).ingredients(run_dates)[1]:
            report_incomplete_fetches(feeds.table("nvd_entries"), runs, warehouse)

    dated_feeds, mitre_df, findings_by_feed, _ = run_concurrently(
        feeds.spark,
        lambda: evidence.load_dated_feeds(feeds, run_dates, policy),
        load_mitre_records,
        lambda: load_mention_findings(feeds, warehouse, run_dates[-1]),
        check_nvd_fetches,
    )
    return catalogue.Evidence(
        mitre=mitre_df,
        mentions=extract_mentions(findings_by_feed.values()),
        **dated_feeds,
    )


def run_daily(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    run_date: date,
    *,
    policy: Policy = DEFAULT_POLICY,
    input_format: InputFormat = "tables",
    on_step: Callable[[Step], None] = log.debug,
) -> ReportSet:
    """Snapshot both catalogues, rescore every CVE, and publish the reports for the run date.

    Corrupt files and malformed vectors are skipped and recorded. An empty feed fails the run before anything is
    scored and before any snapshot or report is published. The job is safe to interrupt and rerun: readers never
    see partial output, and other dates' snapshots and reports are never modified. Each attempt is recorded in the
    run log, along with the severity counts if they were computed.

    Args:
        input_format: ``tables`` for a folder of landed Parquet tables, ``downloads`` for the publishers' raw formats.
        on_step: Called with the name of each step as it completes.
    """
    warehouse = Warehouse(spark, output_location)
    with warehouse.run_log.attempt("daily_run", run_date) as log_entry:
        feeds = _open_feeds(spark, input_location, input_format, run_date, run_date)
        run_evidence = _store_evidence(feeds, warehouse, run_date, policy)
        on_step("snapshots_published")

        report_df = reports.build_full_report(
            catalogue.enrich(run_evidence, policy.epss_threshold), policy
        )
        staged_full_report = warehouse.full_reports.stage(report_df, run_date)
        on_step("full_report_written")

        report_set = write_derived_reports(staged_full_report, warehouse)
        on_step("all_reports_written")

        log_entry.update(asdict(report_set.summaries[run_date]), policy=asdict(policy))
        report_set.publish(run_date)
    return report_set


def backfill(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    first_date: date,
    last_date: date,
    *,
    policy: Policy = DEFAULT_POLICY,
    input_format: InputFormat = "tables",
    full_only: bool = False,
) -> DataFrame:
    """Publish point-in-time reports for a date range, and return the full reports read back from the warehouse.

    All dates are computed together, so each feed is parsed once. A date with an empty feed is not published and is
    noted in the run log, but does not block the other dates. Corrupt files and incomplete fetches are recorded.

    Args:
        full_only: Skip the partial reports and their exports, for backfills that are only used for analysis.
    """
    if not (run_dates := dates_between(first_date, last_date)):
        raise ValueError(f"{last_date} is before {first_date}")
    warehouse = Warehouse(spark, output_location)
    with warehouse.run_log.attempt("backfill", last_date) as log_entry:
        feeds = _open_feeds(spark, input_location, input_format, first_date, last_date)
        run_evidence = _store_history(feeds, warehouse, run_dates, policy)
        report_df = reports.build_full_report(
            catalogue.enrich_for_dates(run_evidence, run_dates, policy.epss_threshold),
            policy,
        )
        staged_full_report = warehouse.full_reports.stage(report_df, *run_dates)
        report_set = (
            None if full_only else write_derived_reports(staged_full_report, warehouse)
        )
        summaries = (
            report_set.summaries
            if report_set
            else summarise(staged_full_report.read(), run_dates)
        )
        log_entry.update(
            {str(run_date): asdict(summary) for run_date, summary in summaries.items()},
            policy=asdict(policy),
        )
        published_dates = []
        for run_date, summary in summaries.items():
            if summary.empty_feeds:
                log.warning(
                    "no report for %s: no rows from %s",
                    run_date,
                    ", ".join(summary.empty_feeds),
                )
            else:
                (report_set or staged_full_report).publish(run_date)
                published_dates.append(run_date)
    return (
        staged_full_report.read(*published_dates)
        if published_dates
        else staged_full_report.read().filter("false")
    )
