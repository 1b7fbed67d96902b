"""Build a run date's evidence and report as lazy DataFrames, directly from the feeds and without writing anything.

Only the available dates are collected up front. They become literals in the query plan, so every scan is pruned to
the NVD runs, KEV edition and EPSS file that the run date uses.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from vulnsift.days import group_days_by_source, distinct_days, with_target_days
from vulnsift.frames import extend, project, union_by_name
from vulnsift.functions.sql import literal
from vulnsift.operators import catalogue, epss, kev, mitre, nvd_snapshots, reports
from vulnsift.operators.catalogue import Evidence
from vulnsift.operators.mentions import (
    EXPLOITDB,
    GITHUB_POC,
    MENTION_FEEDS,
    METASPLOIT,
    NUCLEI,
    PROJECT_ZERO,
    VULNCHECK,
    MentionFeed,
    extract_check_records,
    extract_mentions,
    extract_module_records,
)
from vulnsift.operators.nvd_snapshots import RunCalendar
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.session import run_concurrently
from vulnsift.sources.tables import Feeds


def load_nvd_calendar(feeds: Feeds) -> RunCalendar:
    """Load the calendar of all landed NVD runs."""
    return RunCalendar(distinct_days(feeds.nvd_runs(), "run_date"))


def load_nvd_calendar_for_date(feeds: Feeds, run_date: date) -> RunCalendar:
    """Load the month-to-date NVD calendar, or the full one if that is empty. Cycles end with the month."""
    month_to_date = f"run_date >= {literal(run_date.replace(day=1))} AND run_date <= {literal(run_date)}"
    run_dates = distinct_days(feeds.nvd_runs().filter(month_to_date), "run_date")
    return RunCalendar(run_dates) if run_dates else load_nvd_calendar(feeds)


def load_nvd_rows(
    feeds: Feeds, run_date: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Load the flattened input rows for the run date's NVD snapshot, including older versions of each CVE."""
    calendar = load_nvd_calendar_for_date(feeds, run_date)
    return nvd_snapshots.select_upsert_rows(
        feeds.table("nvd_entries"), calendar, calendar.cycle(run_date), policy
    )


def build_nvd_snapshot(feeds: Feeds, run_date: date) -> DataFrame:
    """Build the run date's NVD snapshot. Upserts compose, so all runs since the rebuild are merged in one shuffle."""
    return nvd_snapshots.upsert(load_nvd_rows(feeds, run_date))


def load_mitre_records(feeds: Feeds) -> DataFrame:
    """Load the flattened MITRE records, skipping files that cannot be parsed."""
    return mitre.records(mitre.flatten_files(feeds.table("mitre_files")))


def kev_edition(feeds: Feeds, run_date: date) -> DataFrame:
    """Load the entries of the KEV edition used for the run date."""
    return kev.get_current_edition(feeds.table("kev_entries"), run_date)


def load_epss_lines(feeds: Feeds, run_date: date) -> DataFrame:
    """Load the lines of the EPSS file used for the run date."""
    return epss.get_current_lines(feeds.table("epss_scores"), run_date)


def findings(feeds: Feeds, mention_feeds: Iterable[MentionFeed]) -> list[DataFrame]:
    """Extract the CVE ids from each landed row of the given mention feeds."""
    return [feed.findings(feeds.table(feed.table)) for feed in mention_feeds]


def mentions(feeds: Feeds) -> DataFrame:
    """Extract the CVE mentions from all six mention feeds."""
    return extract_mentions(findings(feeds, MENTION_FEEDS))


def load_feed_cve_ids(feeds: Feeds, run_date: date) -> DataFrame:
    """Load the CVE ids in each of the eight intelligence feeds as of the run date."""
    feed_dfs = run_concurrently(
        feeds.spark,
        lambda: kev_edition(feeds, run_date),
        lambda: load_epss_lines(feeds, run_date),
        lambda: mentions(feeds),
    )
    return catalogue.union_feed_cve_ids(*feed_dfs)


def load_feed_records(feeds: Feeds, run_date: date) -> DataFrame:
    """Union all intelligence feed records that reference a CVE id, each with its ``feed`` and ``record_name``."""
    kev_df, epss_df = run_concurrently(
        feeds.spark,
        lambda: kev_edition(feeds, run_date),
        lambda: load_epss_lines(feeds, run_date),
    )
    name_columns = {
        EXPLOITDB: "exploit_id",
        GITHUB_POC: "file_path",
        PROJECT_ZERO: "tree_path",
        VULNCHECK: "file_path",
    }
    records_by_feed = {
        "kev": project(
            kev_df,
            "CVE_ID",
            "Ransomware_Affiliation",
            record_name="string(kev_entry_id)",
        ),
        "epss": project(
            epss_df,
            "CVE_ID",
            "EPSS",
            record_name="string(line_id)",
            EPSS_Percentile=epss.format_percent("percentile"),
            EPSS_Above_Threshold=epss.above("EPSS", DEFAULT_POLICY.epss_threshold),
        ),
        METASPLOIT.name: extract_module_records(feeds.table(METASPLOIT.table)),
        NUCLEI.name: extract_check_records(feeds.table(NUCLEI.table)),
        **{
            feed.name: feed.records(feeds.table(feed.table), column)
            for feed, column in name_columns.items()
        },
    }
    return union_by_name(
        extend(df, feed=literal(feed)) for feed, df in records_by_feed.items()
    )


def load_evidence(
    feeds: Feeds, run_date: date, policy: Policy = DEFAULT_POLICY
) -> Evidence:
    """Load the evidence from all ten feeds for the run date."""
    feed_dfs = run_concurrently(
        feeds.spark,
        lambda: load_nvd_rows(feeds, run_date, policy),
        lambda: load_mitre_records(feeds),
        lambda: kev_edition(feeds, run_date),
        lambda: load_epss_lines(feeds, run_date),
        lambda: mentions(feeds),
    )
    return Evidence(*feed_dfs)


def load_dated_feeds(
    feeds: Feeds, run_dates: Sequence[date], policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Load the date-dependent `Evidence` feeds. Each row appears once, with the ``report_dates`` it applies to."""

    def load_dated_nvd() -> DataFrame:
        calendar = load_nvd_calendar(feeds)
        _, report_dates_by_run = calendar.ingredients(run_dates)
        upserts_df = nvd_snapshots.select_upsert_rows(
            feeds.table("nvd_entries"), calendar, report_dates_by_run, policy
        )
        return with_target_days(
            upserts_df, "run_date", report_dates_by_run, "report_dates"
        )

    def load_dated_kev() -> DataFrame:
        entries_df = feeds.table("kev_entries")
        edition_dates = kev.list_edition_dates(entries_df)
        report_dates_by_edition = group_days_by_source(
            run_dates, lambda day: kev.resolve_edition_date(edition_dates, day)
        )
        return with_target_days(
            kev.select_listings(entries_df, report_dates_by_edition),
            "data_date",
            report_dates_by_edition,
            "report_dates",
        )

    def load_dated_epss() -> DataFrame:
        lines_df = epss.filter_lines_for_runs(feeds.table("epss_scores"), run_dates)
        file_dates = epss.list_file_dates(lines_df)
        report_dates_by_file = group_days_by_source(
            run_dates, lambda day: epss.resolve_file_date(file_dates, day)
        )
        return with_target_days(
            epss.select_score_lines(lines_df, report_dates_by_file),
            "score_date",
            report_dates_by_file,
            "report_dates",
        )

    return dict(
        zip(
            ("nvd", "kev", "epss"),
            run_concurrently(
                feeds.spark, load_dated_nvd, load_dated_kev, load_dated_epss
            ),
        )
    )


def build_reconciled_catalogue(feeds: Feeds, run_date: date) -> DataFrame:
    """Reconcile the NVD and MITRE catalogues into one row per CVE."""
    catalogue_dfs = run_concurrently(
        feeds.spark,
        lambda: load_nvd_rows(feeds, run_date),
        lambda: load_mitre_records(feeds),
    )
    return catalogue.reconcile(*catalogue_dfs)


def build_enriched_catalogue(
    feeds: Feeds, run_date: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Combine the catalogues and the ten signals into one row per CVE."""
    return catalogue.enrich(
        load_evidence(feeds, run_date, policy), policy.epss_threshold
    )


def report(feeds: Feeds, run_date: date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the full report that the daily job would publish."""
    return reports.build_full_report(
        build_enriched_catalogue(feeds, run_date, policy), policy
    )


def build_reports_for_dates(
    feeds: Feeds, run_dates: Sequence[date], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the full reports for multiple dates, identified by ``report_date``, without shuffling rows once per date."""
    dated_feeds, mitre_df, mentions_df = run_concurrently(
        feeds.spark,
        lambda: load_dated_feeds(feeds, run_dates, policy),
        lambda: load_mitre_records(feeds),
        lambda: mentions(feeds),
    )
    evidence = Evidence(mitre=mitre_df, mentions=mentions_df, **dated_feeds)
    return reports.build_full_report(
        catalogue.enrich_for_dates(evidence, run_dates, policy.epss_threshold), policy
    )
