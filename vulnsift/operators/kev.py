"""The Known Exploited Vulnerabilities (KEV) catalogue, ingested as a full snapshot per edition."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from vulnsift.days import compare_with_previous, distinct_days, previous_day
from vulnsift.frames import first_per_key, project
from vulnsift.functions.dates import parse_dotted_date, parse_leading_date
from vulnsift.functions.sql import literal, lookup, is_in

EDITION_DATE = parse_dotted_date("catalog_version")


def list_edition_dates(entries: DataFrame) -> list[date]:
    """Return the dates of all editions, ignoring versions that are not valid dates."""
    return distinct_days(entries, "catalog_version", EDITION_DATE)


def resolve_edition_date(edition_dates: Iterable[date], run_date: date) -> date | None:
    """Return the latest edition date on or before the run date, if any."""
    return max((day for day in edition_dates if day <= run_date), default=None)


def select_listings(
    entries: DataFrame, edition_dates: Iterable[date | None]
) -> DataFrame:
    """Select the given editions' entries as signals, keeping duplicates. ``data_date`` is the edition date."""
    dates_by_version = {
        day.isoformat().replace("-", "."): day for day in edition_dates if day
    }
    return project(
        entries.filter(
            f"{is_in('catalog_version', dates_by_version)} AND cve_id != ''"
        ),
        "kev_entry_id",
        "date_added",
        "due_date",
        CVE_ID="cve_id",
        KEV="1",
        Ransomware_Affiliation="IF(known_ransomware_campaign_use = 'Known', 1, 0)",
        data_date=f"CAST({lookup('catalog_version', dates_by_version)} AS DATE)",
    )


def get_current_edition(entries: DataFrame, run_date: date) -> DataFrame:
    """Return `select_listings` for the run's edition, or an empty DataFrame if there is no such edition."""
    return select_listings(
        entries, [resolve_edition_date(list_edition_dates(entries), run_date)]
    )


def deduplicate_by_cve(edition: DataFrame) -> DataFrame:
    """Deduplicate one edition, keeping the first listing for each CVE."""
    return first_per_key(edition, ["CVE_ID"], "kev_entry_id").drop("kev_entry_id")


def find_overdue_cves(edition: DataFrame, run_date: date) -> DataFrame:
    """Return the CVEs in an edition whose ``due_date`` is before the run date, with their ``days_overdue``."""
    due_dates = project(
        deduplicate_by_cve(edition), "CVE_ID", due_date=parse_leading_date("due_date")
    )
    return project(
        due_dates, "*", days_overdue=f"datediff({literal(run_date)}, due_date)"
    ).filter("days_overdue > 0")


def diff_editions(entries: DataFrame) -> DataFrame:
    """Return each edition's additions, removals and ransomware flag changes relative to the previous edition."""
    edition_dates = list_edition_dates(entries)
    flag_pairs = compare_with_previous(
        select_listings(entries, edition_dates),
        edition_dates,
        day="data_date",
        key="CVE_ID",
        value="Ransomware_Affiliation",
        order="kev_entry_id",
    )
    return project(
        flag_pairs.filter("NOT old <=> new"),
        edition_date="data_date",
        CVE_ID="CVE_ID",
        previous_date=previous_day("data_date", edition_dates),
        change_kind="""CASE
            WHEN old IS NULL THEN 'added'
            WHEN new IS NULL THEN 'removed'
            WHEN new = 1 THEN 'ransomware_on'
            ELSE 'ransomware_off'
        END""",
    )
