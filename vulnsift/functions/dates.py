"""Strict parsing of date strings in feeds. All expressions are independent of the session time zone."""

from vulnsift.functions.sql import literal


def _date_pattern(separator: str) -> str:
    return f"(?!0000)[0-9]{{4}}{separator}[0-9]{{2}}{separator}[0-9]{{2}}"


def extract_date(text: str, prefix_pattern: str, suffix_pattern: str) -> str:
    """Extract the yyyy-MM-dd date between two regex patterns, or return null if it is missing or invalid."""
    pattern = f"{prefix_pattern}({_date_pattern('-')}){suffix_pattern}"
    return f"try_cast(regexp_extract({text}, {literal(pattern)}) AS DATE)"


def parse_leading_date(text: str) -> str:
    """Parse the first ten characters as a strict yyyy-MM-dd date, or return null if they are invalid."""
    return extract_date(text, r"\A", "")


def parse_dotted_date(text: str) -> str:
    """Parse the entire string as a strict yyyy.MM.dd date, or return null if it is invalid."""
    pattern = rf"\A({_date_pattern('[.]')})\z"
    return f"try_cast(replace(regexp_extract({text}, {literal(pattern)}), '.', '-') AS DATE)"


def hour_start(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ))"
