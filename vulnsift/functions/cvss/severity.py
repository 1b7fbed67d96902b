"""CVSS severity ratings."""

from vulnsift.functions.sql import is_in

SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "NONE")
URGENT = ("CRITICAL", "HIGH")
UNSCORED = "UNSCORED"


def score(tenths: str) -> str:
    """Convert integer tenths to a score from 0.0 to 10.0."""
    return f"{tenths} / 10D"


def severity(tenths: str, major_version: str) -> str:
    """Map a score to the severity rating for its CVSS major version. CVSS v2 has neither NONE nor CRITICAL."""
    return f"""CASE
        WHEN {tenths} >= 90 AND {major_version} > 2 THEN 'CRITICAL'
        WHEN {tenths} >= 70 THEN 'HIGH'
        WHEN {tenths} >= 40 THEN 'MEDIUM'
        WHEN {tenths} = 0 AND {major_version} > 2 THEN 'NONE'
        WHEN {tenths} >= 0 THEN 'LOW'
    END"""


def is_urgent(rating: str) -> str:
    """Check whether a severity rating is CRITICAL or HIGH; null for an unscored CVE."""
    return is_in(rating, URGENT)


def or_unscored(rating: str) -> str:
    """Replace a null severity rating with ``UNSCORED``."""
    return f"coalesce({rating}, '{UNSCORED}')"
