"""CVE ID validation and normalization. Joins match IDs exactly; these helpers diagnose unmatched IDs."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from vulnsift.functions.sql import literal, matches


def is_well_formed(cve_id: str) -> str:
    return matches(cve_id, r"\ACVE-[0-9]{4}-[0-9]{4,}\z")


def id_year(cve_id: str) -> str:
    """Extract the four-digit year, or null if the ID lacks a valid ``CVE-YYYY-`` prefix."""
    return rf"nullif(regexp_extract({cve_id}, '\\ACVE-([0-9]{{4}})-'), '')"


def normalize_id(cve_id: str) -> str:
    """Trim surrounding ASCII whitespace and uppercase ASCII letters."""
    return f"translate(btrim({cve_id}, {literal(whitespace)}), '{ascii_lowercase}', '{ascii_uppercase}')"


def normalize_hyphens(cve_id: str) -> str:
    """Replace Unicode dashes and minus signs, as inserted by word processors, with ASCII hyphens."""
    return f"regexp_replace({cve_id}, {literal(r'[\p{Pd}\x{2212}]')}, '-')"
