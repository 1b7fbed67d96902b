"""Queries that run the daily job and its variants, or summarise its report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vulnsift.operators import reports, sensitivity
from vulnsift.operators.scoring import SCORE_COLUMNS
from vulnsift.plans import evidence
from vulnsift.plans.daily_run import backfill, run_daily
from vulnsift.plans.publishing import publish_wide_report
from vulnsift.plans.restart_drill import run_restart_drill
from vulnsift.policy import SIGNALS, Policy
from vulnsift.queries import RUN_DATE, create_scratch_warehouse
from vulnsift.sources.tables import LandedTables


def daily_rescore_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job, and return the signals and scores of the published full report."""
    report_set = run_daily(
        spark, data_dir, create_scratch_warehouse(spark).location, run_date
    )
    return report_set.full.read().selectExpr(
        "CVE_ID",
        "CVE_TrueUp_Missing",
        *SIGNALS,
        "EPSS",
        "cvss_vector_used",
        "cvss_version_used",
        "cvss_report_confidence",
        "cvss_has_reference",
        "Sum_of_Flagging_Sources",
        "exploit_maturity",
        "temporal_vector",
        *SCORE_COLUMNS,
    )


def partial_report_publish(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job, and return the published 25-column report."""
    report_set = run_daily(
        spark, data_dir, create_scratch_warehouse(spark).location, run_date
    )
    return report_set.partial.read().drop("report_date")


def full_report_wide(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job, and publish its full report with a column for every CVSS key that any publisher supplies."""
    warehouse = create_scratch_warehouse(spark)
    report_set = run_daily(spark, data_dir, warehouse.location, run_date)
    return publish_wide_report(
        report_set.full.read(), warehouse, run_date, LandedTables(spark, data_dir)
    )


def daily_run_legacy(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job with the legacy policy, for backward compatibility with existing reports."""
    report_set = run_daily(
        spark,
        data_dir,
        create_scratch_warehouse(spark).location,
        run_date,
        policy=Policy(legacy=True),
    )
    vector_columns = ("cvss_vector_used", "exploit_maturity", "temporal_vector")
    return report_set.full.read().selectExpr("CVE_ID", *vector_columns, *SCORE_COLUMNS)


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt and restart the daily job, and return the published reports for the run date and the previous day."""
    return run_restart_drill(
        spark, data_dir, create_scratch_warehouse(spark).location, run_date
    ).selectExpr(
        "report_date",
        "CVE_ID",
        "NVD_Date_Updated",
        "Sum_of_Flagging_Sources",
        "temporal_vector",
        "base_score",
        "temporal_score",
    )


def report_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, n_days: int = 6
) -> DataFrame:
    """Backfill point-in-time reports for the last ``n_days`` days, and return the severity trend."""
    start_date = run_date - timedelta(n_days - 1)
    output_location = create_scratch_warehouse(spark).location
    return reports.compute_severity_trend(
        backfill(spark, data_dir, output_location, start_date, run_date)
    )


def report_day_diff(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the CVEs whose temporal vector or score changed since the previous day."""
    dates = [run_date - timedelta(1), run_date]
    return reports.diff_reports(
        evidence.build_reports_for_dates(LandedTables(spark, data_dir), dates), *dates
    )


def severity_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the run date's CVEs by base severity and by temporal severity, in descending order of count."""
    return reports.count_by_severity(
        evidence.report(LandedTables(spark, data_dir), run_date)
    )


def severity_shift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the CVEs in each severity band before and after rescoring."""
    return reports.severity_shift(
        evidence.report(LandedTables(spark, data_dir), run_date)
    )


def epss_threshold_sweep(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how alternative EPSS thresholds affect the number of flagged and urgent-severity CVEs."""
    return sensitivity.sweep_thresholds(
        evidence.build_enriched_catalogue(LandedTables(spark, data_dir), run_date)
    )


def triage_strategy_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare triage strategies by workload and coverage of known-exploited CVEs."""
    return sensitivity.compute_triage_coverage(
        evidence.build_enriched_catalogue(LandedTables(spark, data_dir), run_date)
    )


def cwe_risk_profile(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise rescored severity and exploitation by CWE."""
    return reports.summarise_weaknesses(
        evidence.report(LandedTables(spark, data_dir), run_date)
    )


def product_risk_ranking(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank all affected products by the number of CVEs that remain urgent after rescoring."""
    return reports.rank_products(
        evidence.report(LandedTables(spark, data_dir), run_date)
    )
