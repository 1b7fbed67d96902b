"""Queries on the NVD feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vulnsift.operators import catalogue_quality, nvd, nvd_audit, nvd_snapshots
from vulnsift.plans import evidence, nvd_refresh
from vulnsift.queries import RUN_DATE, create_scratch_warehouse
from vulnsift.sources.tables import LandedTables, read_table

REBUILD_DATE = RUN_DATE.replace(day=1)

_PLAIN_COLUMNS = (
    "NVD_Source_Identifier",
    "NVD_Date_Published",
    "NVD_Date_Updated",
    "NVD_Vulnerability_Status",
    "NVD_Description",
    "NVD_CPEs",
    "array_join(NVD_CWEs, ';') AS NVD_CWEs",
    "size(NVD_Reference_Urls) AS n_urls",
    "NVD_Patch",
    "NVD_has_reference",
    "NVD_version",
    "NVD_vectorString",
    "NVD_baseScore",
    "NVD_baseSeverity",
)


def nvd_full_load(
    spark: SparkSession, data_dir: str, run_date: date = REBUILD_DATE
) -> DataFrame:
    """Flatten a full NVD listing and write the run date's snapshot, with one row per usable entry."""
    snapshot_df = nvd_refresh.load_full_listing(
        LandedTables(spark, data_dir), create_scratch_warehouse(spark), run_date
    )
    return snapshot_df.selectExpr("entry_id", "NVD_CVE_ID", *_PLAIN_COLUMNS)


def nvd_daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh the snapshots up to the run date and return the latest, with one row per CVE."""
    snapshot_df = nvd_refresh.refresh_nvd(
        LandedTables(spark, data_dir), create_scratch_warehouse(spark), run_date
    )
    return snapshot_df.selectExpr("NVD_CVE_ID", "entry_id", *_PLAIN_COLUMNS)


def nvd_snapshot_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot per run, and summarise each run's inserts, updates and deletes."""
    return nvd_refresh.keep_ledger(
        LandedTables(spark, data_dir), create_scratch_warehouse(spark)
    )


def nvd_change_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that each run would apply as incremental changes."""
    return nvd.select_changed_entries(read_table(spark, data_dir, "nvd_entries"))


def nvd_metric_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CVSS metric selected for each entry, and the reason for any excluded entry."""
    return nvd.select_entry_metrics(read_table(spark, data_dir, "nvd_entries"))


def nvd_reference_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entry's reference URLs and tags, flagging those that indicate a patch."""
    return nvd.summarise_reference_tags(read_table(spark, data_dir, "nvd_entries"))


def nvd_affected_products(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the vendors and products affected by each CVE in the current snapshot."""
    snapshot_df = evidence.build_nvd_snapshot(LandedTables(spark, data_dir), run_date)
    return nvd.explode_affected_products(
        snapshot_df.withColumnRenamed("NVD_CVE_ID", "CVE_ID")
    )


def nvd_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every downloaded page for pagination gaps and missing entries against the reported total."""
    return nvd_audit.audit_page_completeness(read_table(spark, data_dir, "nvd_entries"))


def nvd_source_backlog(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise the count and age of CVEs awaiting analysis or a score, by source organisation."""
    return nvd_audit.summarise_source_backlog(
        read_table(spark, data_dir, "nvd_entries"), run_date
    )


def nvd_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each CVE's status, vector and patch flag."""
    return nvd_audit.build_version_history(read_table(spark, data_dir, "nvd_entries"))


def nvd_rebuild_drift(
    spark: SparkSession, data_dir: str, run_date: date = REBUILD_DATE
) -> DataFrame:
    """Find drift between the incrementally updated snapshot and a full rebuild."""
    feeds = LandedTables(spark, data_dir)
    return nvd_snapshots.find_rebuild_drift(
        feeds.table("nvd_entries"), evidence.load_nvd_calendar(feeds), run_date
    )


def published_score_check(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare published base scores with the scores recomputed from their vectors, by source organisation."""
    return catalogue_quality.summarise_score_discrepancies(
        evidence.build_nvd_snapshot(LandedTables(spark, data_dir), run_date)
    )
