"""Split a publisher's CVSS object into four typed columns and a map of the remaining keys.

This keeps the schema of stored tables stable when publishers add keys.
"""

from vulnsift.functions.sql import is_in

CVSS_KEYS = ("version", "vectorString", "baseScore", "baseSeverity")


def split_cvss_keys(cvss_map: str) -> dict[str, str]:
    """Return expressions for the typed keys and ``otherKeys`` of a CVSS object parsed as a map of strings."""
    return {key: f"{cvss_map}['{key}']" for key in CVSS_KEYS} | {
        "baseScore": f"try_cast({cvss_map}['baseScore'] AS DOUBLE)",
        "otherKeys": f"map_filter({cvss_map}, (name, text) -> NOT {is_in('name', CVSS_KEYS)})",
    }
