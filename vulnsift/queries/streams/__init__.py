"""Streaming jobs replayed over landed tables in several batches, with a restart after each batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnsift.operators.mentions import MENTION_FEEDS
from vulnsift.operators.watchlist import find_hot_cves
from vulnsift.plans import evidence
from vulnsift.queries import RUN_DATE
from vulnsift.session import run_concurrently
from vulnsift.sources.tables import LandedTables
from vulnsift.streaming import catalogues, scores, signals, watchlist
from vulnsift.streaming.job import StreamJob
from vulnsift.streaming.replay import replay, replay_table


def nvd_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the NVD table from a stream of entries."""
    return replay_table(
        spark, data_dir, "nvd_entries", catalogues.nvd_table
    ).selectExpr(
        "NVD_CVE_ID",
        "run_date",
        "entry_id",
        "NVD_Date_Updated",
        "NVD_Vulnerability_Status",
        "NVD_Description",
        "NVD_Patch",
        "NVD_has_reference",
        "NVD_version",
        "NVD_vectorString",
    )


def nvd_change_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated change feed that emits each NVD modification exactly once."""
    return replay_table(spark, data_dir, "nvd_entries", catalogues.nvd_change_feed)


def mitre_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the MITRE table from a stream of record files."""
    return replay_table(
        spark, data_dir, "mitre_files", catalogues.mitre_table
    ).selectExpr(
        "Mitre_CVE_ID",
        "file_path",
        "Mitre_Date_Updated",
        "Mitre_Report_State",
        "Mitre_Assigner_Org",
        "Mitre_Impacted_Product",
        "Mitre_PacketStorm",
        "Mitre_version",
        "Mitre_vectorString",
    )


def rescore_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore submitted rows as they arrive."""
    return replay_table(spark, data_dir, "scoring_inputs", scores.scored_rows)


def severity_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running severity counts before and after rescoring."""
    return replay_table(spark, data_dir, "scoring_inputs", scores.severity_totals)


def exploit_signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the streams of the six mention feeds into per-CVE signals."""
    return replay(
        spark, data_dir, [feed.table for feed in MENTION_FEEDS], signals.mention_table
    ).read()


def epss_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for CVEs whose EPSS score has reached the threshold."""
    return replay_table(spark, data_dir, "epss_scores", signals.probability_alerts)


def watchlist_enrich_stream(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Emit one alert per incoming watchlist entry that is still urgent in the daily report."""
    feeds = LandedTables(spark, data_dir)

    def make_job(watchlist_df: DataFrame, location: str) -> StreamJob:
        static_inputs = run_concurrently(
            spark,
            lambda: evidence.report(feeds, run_date),
            lambda: find_hot_cves(feeds.table("watchlist")),
        )
        return watchlist.urgent_alerts(watchlist_df, location, *static_inputs)

    return replay_table(spark, data_dir, "watchlist", make_job)


def watchlist_hourly_stream(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new watchlist entries for known-exploited CVEs per hour, updating the counts as late data arrives."""
    feeds = LandedTables(spark, data_dir)

    def make_job(watchlist_df: DataFrame, location: str) -> StreamJob:
        kev_df = evidence.kev_edition(feeds, run_date)
        return watchlist.hourly_counts(
            watchlist_df, location, kev_df, find_hot_cves(feeds.table("watchlist"))
        )

    return replay_table(spark, data_dir, "watchlist", make_job)
