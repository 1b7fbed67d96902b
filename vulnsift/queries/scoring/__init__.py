"""Queries over the rows submitted directly to the scoring job."""

from pyspark.sql import DataFrame, SparkSession

from vulnsift.functions.cvss.vectors import V2, V3
from vulnsift.operators import scoring, sensitivity, temporal
from vulnsift.operators.scoring import SCORE_COLUMNS
from vulnsift.plans.rescoring import rescore_and_report
from vulnsift.policy import Policy
from vulnsift.queries import RUN_DATE, create_scratch_warehouse
from vulnsift.sources.tables import read_table

_RESCORED = ("exploit_maturity", "temporal_vector", *SCORE_COLUMNS)


def _read_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_inputs")


def _read_first_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.first_submissions(_read_scoring_inputs(spark, data_dir))


def rescore_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each row, deriving exploit maturity from the number of flagging sources, and report unscored rows."""
    scored = rescore_and_report(
        _read_scoring_inputs(spark, data_dir),
        ["row_id", "cve_id"],
        create_scratch_warehouse(spark),
        RUN_DATE,
    )
    return scored.selectExpr("row_id", "cve_id", "Sum_of_Flagging_Sources", *_RESCORED)


def rescore_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each row, deriving exploit maturity from specific combinations of sources."""
    scored = scoring.rescore(
        _read_scoring_inputs(spark, data_dir), Policy(maturity="rules")
    )
    return scored.selectExpr("row_id", "cve_id", "maturity_level", *_RESCORED)


def temporal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append temporal metrics to each row's vector, using the syntax of its CVSS version."""
    return temporal.with_temporal_vector(
        _read_scoring_inputs(spark, data_dir)
    ).selectExpr(
        "row_id",
        "cvss_vector_used",
        "cvss_version_used",
        "cvss_report_confidence",
        "cvss_has_reference",
        "Sum_of_Flagging_Sources",
        "exploit_maturity",
        "temporal_vector",
    )


def vector_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's vector into its main metrics, or report why it cannot be scored."""
    metrics = (
        "attack_vector",
        "attack_complexity",
        "confidentiality",
        "integrity",
        "availability",
    )
    return scoring.audit_vectors(_read_scoring_inputs(spark, data_dir)).selectExpr(
        "row_id", "family", "verdict", *metrics
    )


def cvss2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each published v2 vector with its publisher's temporal metrics."""
    return scoring.score_as_published(
        scoring.count_published_vectors(_read_scoring_inputs(spark, data_dir)), V2
    )


def cvss3_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each published v3.0 and v3.1 vector with its publisher's temporal metrics."""
    return scoring.score_as_published(
        scoring.count_published_vectors(_read_scoring_inputs(spark, data_dir)), V3
    )


def cvss4_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each published v4 vector at all three threat levels."""
    return scoring.score_threat_levels(
        scoring.count_published_vectors(_read_scoring_inputs(spark, data_dir))
    )


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CVEs moving from each base severity to each temporal severity, per CVSS version."""
    return sensitivity.count_severity_transitions(
        _read_first_submissions(spark, data_dir)
    )


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare severities under the count-based and rule-based maturity policies."""
    return sensitivity.compare_maturity_policies(
        _read_first_submissions(spark, data_dir)
    )


def legacy_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how severities change when migrating from the legacy policy."""
    return sensitivity.compare_legacy_policy(_read_first_submissions(spark, data_dir))


def signal_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing each intelligence source would affect the scores."""
    return sensitivity.compute_signal_ablation(_read_first_submissions(spark, data_dir))
