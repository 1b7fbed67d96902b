"""Queries that join and compare the catalogues and the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnsift.operators import catalogue_quality, reports, sensitivity
from vulnsift.plans import evidence, feed_loads
from vulnsift.policy import SIGNALS
from vulnsift.queries import RUN_DATE
from vulnsift.session import run_concurrently
from vulnsift.sources.tables import LandedTables


def catalogue_reconcile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile NVD and MITRE into one row per CVE, flagging which catalogue, if any, is missing it."""
    return evidence.build_reconciled_catalogue(
        LandedTables(spark, data_dir), run_date
    ).selectExpr(
        "CVE_ID",
        "CVE_TrueUp_Missing",
        "NVD_Vulnerability_Status",
        "NVD_Description",
        "NVD_Patch",
        "NVD_has_reference",
        "NVD_version",
        "NVD_vectorString",
        "Mitre_Report_State",
        "Mitre_Assigner_Org",
        "Mitre_Description",
        "Mitre_References",
        "Mitre_PacketStorm",
        "Mitre_version",
        "Mitre_vectorString",
    )


def catalogue_enrich(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten exploitation signals for every ID found in any catalogue or feed."""
    enriched_df = feed_loads.load_enriched(LandedTables(spark, data_dir), run_date)
    return enriched_df.selectExpr(
        "CVE_ID", "CVE_TrueUp_Missing", *SIGNALS, "EPSS", "EPSS_Percentile"
    )


def feed_status(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the freshness of each of the ten feeds and whether it has any rows."""
    return catalogue_quality.feed_status(
        evidence.load_evidence(LandedTables(spark, data_dir), run_date), run_date
    )


def catalogue_gap_rollup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up the coverage gaps between NVD and MITRE by year and assigner."""
    return catalogue_quality.roll_up_coverage_gaps(
        evidence.build_reconciled_catalogue(LandedTables(spark, data_dir), run_date)
    )


def catalogue_score_conflicts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find CVEs whose NVD and MITRE vectors produce different base scores."""
    return catalogue_quality.find_score_conflicts(
        evidence.build_reconciled_catalogue(LandedTables(spark, data_dir), run_date)
    )


def feed_orphans(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find flagged IDs whose signals go unused because they match no catalogue, and suggest the likely intended CVE."""
    return catalogue_quality.find_orphan_ids(
        evidence.build_enriched_catalogue(LandedTables(spark, data_dir), run_date)
    )


def signal_overlap(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the overlap between the ten equally weighted signals."""
    return sensitivity.compute_signal_overlap(
        evidence.build_enriched_catalogue(LandedTables(spark, data_dir), run_date)
    )


def exploit_lead_times(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each CVE's lead time from publication to a public exploit and to a KEV listing."""
    feeds = LandedTables(spark, data_dir)
    snapshot_df, kev_df = run_concurrently(
        spark,
        lambda: evidence.build_nvd_snapshot(feeds, run_date),
        lambda: evidence.kev_edition(feeds, run_date),
    )
    return reports.compute_lead_times(
        snapshot_df, feeds.table("exploitdb_rows"), kev_df
    )
