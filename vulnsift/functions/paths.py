"""Parsing and classification of landed file paths. Paths are case-sensitive and relative to their tree's root."""

from datetime import date

from vulnsift.functions.dates import extract_date
from vulnsift.functions.sql import matches


def top_folder(path: str) -> str:
    return f"substring_index({path}, '/', 1)"


def parent_folder(path: str) -> str:
    return f"substring_index(substring_index({path}, '/', -2), '/', 1)"


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def is_json_file(path: str) -> str:
    return f"endswith({path}, '.json')"


def is_record_file(path: str) -> str:
    """Check whether the path is a CVE record: a JSON file in any subdirectory. Root-level JSON files are metadata."""
    return f"({is_json_file(path)} AND contains({path}, '/'))"


def is_note_file(path: str) -> str:
    """Check whether the path is a note: a Markdown file directly inside a directory with a four-digit name."""
    return matches(path, r"(?:\A|/)[0-9]{4}/[^/]*\.md\z")


def is_archive_file(path: str) -> str:
    return f"endswith({path}, '.zip')"


def epss_file_name(day: date) -> str:
    """Return the EPSS score file name for a date, as a plain string rather than a SQL expression."""
    return f"epss_scores-{day.isoformat()}.csv.gz"


def epss_file_date(name: str) -> str:
    """Extract the date from an EPSS score file name, or return null for any other name."""
    return extract_date(name, r"\Aepss_scores-", r"\.csv\.gz\z")
