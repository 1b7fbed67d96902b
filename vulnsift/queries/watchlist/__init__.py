"""Queries over the watchlist of CVEs that teams track for their assets."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnsift.operators import kev, watchlist
from vulnsift.operators.skew import HotKeys
from vulnsift.plans import evidence
from vulnsift.queries import RUN_DATE
from vulnsift.session import run_concurrently
from vulnsift.sources.tables import Feeds, LandedTables, read_table


def _join_watchlist(
    spark: SparkSession,
    data_dir: str,
    operator: Callable[[DataFrame, DataFrame, HotKeys], DataFrame],
    known: Callable[[Feeds], DataFrame],
) -> DataFrame:
    """Join the watchlist to the lookup table built by ``known``, detecting hot keys while the lookup is built."""
    feeds = LandedTables(spark, data_dir)
    watchlist_df = feeds.table("watchlist")
    return operator(
        watchlist_df,
        *run_concurrently(
            spark, lambda: known(feeds), lambda: watchlist.find_hot_cves(watchlist_df)
        )
    )


def watchlist_feed_lookup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report which intelligence feeds cover the CVEs on each team's watchlist."""
    return _join_watchlist(
        spark,
        data_dir,
        watchlist.feeds_knowing,
        lambda feeds: evidence.load_feed_cve_ids(feeds, run_date),
    )


def watchlist_feed_records(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the distinct records from each feed that reference a watchlist CVE."""
    feeds = LandedTables(spark, data_dir)
    records = watchlist.filter_to_watchlist(
        feeds.table("watchlist"), evidence.load_feed_records(feeds, run_date)
    )
    detail_columns = (
        "Ransomware_Affiliation",
        "EPSS",
        "EPSS_Percentile",
        "EPSS_Above_Threshold",
    )
    return records.selectExpr(
        "CVE_ID AS cve_id", "feed", "record_name", *detail_columns
    ).distinct()


def watchlist_ransomware_lookup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Enrich each watchlist entry with its CVE's known-exploited and ransomware flags."""
    return _join_watchlist(
        spark,
        data_dir,
        watchlist.with_kev_flags,
        lambda feeds: evidence.kev_edition(feeds, run_date),
    )


def watchlist_epss_lookup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Enrich each watchlist entry with its CVE's current EPSS score."""
    return _join_watchlist(
        spark,
        data_dir,
        watchlist.with_probability,
        lambda feeds: evidence.load_epss_lines(feeds, run_date),
    )


def watchlist_epss_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each watchlist entry with its CVE's EPSS score as of the date it was listed."""
    return _join_watchlist(
        spark,
        data_dir,
        watchlist.with_probability_as_listed,
        lambda feeds: feeds.table("epss_scores"),
    )


def watchlist_priorities(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each team's 20 most urgent CVEs after rescoring."""
    return _join_watchlist(
        spark,
        data_dir,
        watchlist.priorities,
        lambda feeds: evidence.report(feeds, run_date),
    )


def watchlist_exposure(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how much rescoring reduces each team's urgent workload, in CVEs and in assets."""
    return _join_watchlist(
        spark,
        data_dir,
        watchlist.exposure,
        lambda feeds: evidence.report(feeds, run_date),
    )


def watchlist_overdue_kev(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the known-exploited CVEs on each team's watchlist that are past their remediation due date."""
    return _join_watchlist(
        spark,
        data_dir,
        watchlist.overdue,
        lambda feeds: kev.find_overdue_cves(
            evidence.kev_edition(feeds, run_date), run_date
        ),
    )


def watchlist_id_repairs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Suggest corrections for mistyped IDs that make lookups miss a catalogued CVE, with that CVE's severity."""
    feeds = LandedTables(spark, data_dir)
    return watchlist.suggest_id_corrections(
        feeds.table("watchlist"), evidence.report(feeds, run_date)
    )


def exposed_assets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct assets and teams affected by each watchlist CVE."""
    return watchlist.estimate_reach(read_table(spark, data_dir, "watchlist"))


def watchlist_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CVEs that each account for at least 0.2% of all lookups."""
    return watchlist.find_heavy_hitters(read_table(spark, data_dir, "watchlist"))
