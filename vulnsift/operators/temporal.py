"""Derive the temporal metrics of each CVE's CVSS vector from its evidence."""

from pyspark.sql import DataFrame

from vulnsift.frames import extend, project
from vulnsift.functions.cvss.vectors import (
    CvssFamily,
    by_family,
    family_of,
    without_temporal_metrics,
)
from vulnsift.functions.sql import to_flag, lookup, is_in
from vulnsift.policy import DEFAULT_POLICY, SIGNALS, Policy

# NVD statuses of a CVE whose analysis is not finished.
PENDING_STATUSES = ("Received", "Awaiting Analysis", "Undergoing Analysis")

# Metric codes for each level, by CVSS family. Version 4 has no remediation level or report confidence.
MATURITY_CODES = {
    2: {"unproven": "E:U", "poc": "E:POC", "functional": "E:F", "high": "E:H"},
    3: {"unproven": "E:U", "poc": "E:P", "functional": "E:F", "high": "E:H"},
    4: {"unproven": "E:U", "poc": "E:P", "functional": "E:A", "high": "E:A"},
}
REMEDIATION_CODES = {
    2: {"official": "RL:OF", "temporary": "RL:TF", "unavailable": "RL:U"},
    3: {"official": "RL:O", "temporary": "RL:T", "unavailable": "RL:U"},
}
CONFIDENCE_CODES = {
    2: {"confirmed": "RC:C", "reasonable": "RC:UR", "unknown": "RC:UC"},
    3: {"confirmed": "RC:C", "reasonable": "RC:R", "unknown": "RC:U"},
}

# All columns added by scoring. They are dropped first so that a published report can be rescored.
DERIVED_COLUMNS = (
    *(
        "cvss_vector_used",
        "cvss_version_used",
        "cvss_report_confidence",
        "cvss_has_reference",
        "cvss_family",
    ),
    *(
        "Sum_of_Flagging_Sources",
        "maturity_level",
        "remediation_level",
        "confidence_level",
        "exploit_maturity",
    ),
    *(
        "temporal_vector",
        "verdict",
        "base_score",
        "base_severity",
        "temporal_score",
        "temporal_severity",
    ),
)

_REMEDIATION_LEVEL = """CASE
    WHEN NVD_Patch THEN 'official'
    WHEN cvss_has_reference THEN 'temporary'
    ELSE 'unavailable'
END"""
_CONFIDENCE_LEVEL = f"""CASE
    WHEN cvss_report_confidence = 'REJECTED' THEN 'unknown'
    WHEN {is_in("cvss_report_confidence", PENDING_STATUSES)} THEN 'reasonable'
    ELSE 'confirmed'
END"""


def maturity_by_count(n_signals: str, policy: Policy = DEFAULT_POLICY) -> str:
    """Build a SQL expression that maps a signal count to a maturity level for the row's ``cvss_family``."""
    return f"""CASE
        WHEN {n_signals} < {policy.poc_from} THEN 'unproven'
        WHEN cvss_family = 4 THEN IF({n_signals} < {policy.attacked_from}, 'poc', 'high')
        WHEN {n_signals} < {policy.functional_from} THEN 'poc'
        WHEN {n_signals} < {policy.high_from} THEN 'functional'
        ELSE 'high'
    END"""


def maturity_by_rules() -> str:
    """Build a SQL expression for maturity from three rules: multiple public sources, Metasploit, ransomware use."""
    n_public_sources = "(KEV + Nuclei + POC_In_Github + ExploitDB)"
    n_rules_matched = (
        f"(int({n_public_sources} >= 2) + Metasploit_Module + Ransomware_Affiliation)"
    )
    return f"""CASE
        WHEN {n_rules_matched} >= 2 THEN 'high'
        WHEN {n_rules_matched} = 1 THEN 'functional'
        WHEN {n_public_sources} = 1 THEN 'poc'
        ELSE 'unproven'
    END"""


def temporal_metrics_expr(maturity_level: str) -> str:
    """Build a SQL expression that formats the temporal levels for the row's CVSS family, e.g. ``E:P/RL:T/RC:C``."""
    codes_by_level = {
        maturity_level: MATURITY_CODES,
        "remediation_level": REMEDIATION_CODES,
        "confidence_level": CONFIDENCE_CODES,
    }

    def format_metrics(family: CvssFamily) -> str:
        metric_exprs = [
            lookup(level, codes[family.number])
            for level, codes in codes_by_level.items()
            if family.number in codes
        ]
        return f"concat_ws('/', {', '.join(metric_exprs)})"

    return f"coalesce({by_family('cvss_family', format_metrics)}, '')"


def _vector_used_expr(policy: Policy) -> str:
    vector = "coalesce(NVD_vectorString, Mitre_vectorString)"
    if not policy.legacy:
        return without_temporal_metrics(vector)
    return f"replace({vector}, 'E:', '')" if policy.maturity == "count" else vector


def _has_reference(policy: Policy) -> str:
    if policy.legacy:
        return "NVD_has_reference IS NOT NULL OR Mitre_References IS NOT NULL"
    return "coalesce(NVD_has_reference, Mitre_References != '', false)"


def with_vector_used(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the four ``cvss_`` input columns for scoring, using NVD values and falling back to MITRE when null."""
    return extend(
        df.drop(*DERIVED_COLUMNS),
        cvss_vector_used=_vector_used_expr(policy),
        cvss_version_used="coalesce(NVD_version, Mitre_version)",
        cvss_report_confidence="coalesce(NVD_Vulnerability_Status, Mitre_Report_State)",
        cvss_has_reference=_has_reference(policy),
    )


def with_temporal_vector(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Normalize the ten signals to 0 or 1, derive the three temporal levels and append them to the vector."""
    evidence_df = project(
        with_vector_used(df, policy),
        f"* EXCEPT ({', '.join(SIGNALS)})",
        **{signal: to_flag(signal) for signal in SIGNALS},
        cvss_family=family_of("cvss_version_used"),
    )
    n_signals = f"({' + '.join(SIGNALS)})"
    levels_df = extend(
        extend(evidence_df, Sum_of_Flagging_Sources=n_signals),
        maturity_level=(
            maturity_by_count("Sum_of_Flagging_Sources", policy)
            if policy.maturity == "count"
            else maturity_by_rules()
        ),
        remediation_level="'temporary'" if policy.legacy else _REMEDIATION_LEVEL,
        confidence_level=_CONFIDENCE_LEVEL,
    )
    return extend(
        extend(levels_df, exploit_maturity=temporal_metrics_expr("maturity_level")),
        temporal_vector="IF(cvss_vector_used != '', concat(cvss_vector_used, '/', exploit_maturity), NULL)",
    )
