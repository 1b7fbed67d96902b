"""Build and compare daily snapshots of the NVD table."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from vulnsift.days import (
    compare_with_previous,
    create_days_df,
    previous_day,
    explode_target_days,
)
from vulnsift.frames import aggregate, extend, first_per_key, project, union_by_name
from vulnsift.functions.sql import literal, is_in, struct
from vulnsift.operators import nvd
from vulnsift.operators.skew import estimate_hot_keys
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.session import checkpoint

# Versions of a CVE are ordered by position in the feed, regardless of their own timestamps.
NEWEST_FIRST = "run_date DESC, entry_id DESC"


@dataclass(frozen=True)
class RunCalendar:
    """The dates on which NVD entries were ingested, in ascending order."""

    days: Sequence[date]

    @cached_property
    def rebuilds(self) -> list[date]:
        """The dates of full rebuilds: runs on the first of a month or after a day without a run."""
        run_dates = set(self.days)
        return [
            day
            for day in self.days
            if day.day == 1 or day - timedelta(1) not in run_dates
        ]

    def cycle(self, day: date) -> list[date]:
        """Return the runs that make up the snapshot as of ``day``: the latest rebuild and subsequent updates."""
        start = max(
            (run_date for run_date in self.rebuilds if run_date <= day),
            default=date.max,
        )
        return [run_date for run_date in self.days if start <= run_date <= day]

    def ingredients(
        self, target_dates: Iterable[date], stored_dates: Collection[date] = ()
    ) -> tuple[dict[date, list[date]], dict[date, list[date]]]:
        """Return two mappings to dependent target dates: one keyed by stored base snapshot, the other by run.

        Each snapshot is built from the latest earlier stored snapshot in its cycle, plus the subsequent runs.
        """
        targets_by_base, targets_by_run = {}, {}
        for day in target_dates:
            cycle = self.cycle(day)
            base = max(
                (run_date for run_date in cycle[:-1] if run_date in stored_dates),
                default=None,
            )
            if base:
                targets_by_base.setdefault(base, []).append(day)
            for run in cycle[cycle.index(base) + 1 :] if base else cycle:
                targets_by_run.setdefault(run, []).append(day)
        return targets_by_base, targets_by_run


def select_upsert_rows(
    entries: DataFrame,
    calendar: RunCalendar,
    runs: Collection[date],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the flat rows to upsert for ``runs``: all usable rows for a rebuild, else those in the change window."""
    rebuilds = [day for day in calendar.rebuilds if day in runs]
    upsert_filter = f"{is_in('run_date', runs)} AND ({is_in('run_date', rebuilds)} OR {nvd.in_change_window()})"
    return nvd.flatten_entries(entries.filter(upsert_filter), policy)


def upsert(*tables: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Merge flat NVD tables, keeping the entire latest row for each CVE. CVEs are never deleted."""
    return first_per_key(union_by_name(tables), ["NVD_CVE_ID", *within], NEWEST_FIRST)


def _repartition_by_cve(versions: DataFrame) -> DataFrame:
    """Repartition by CVE ID, first deduplicating hot keys to one row per ``source_date`` to avoid skew."""
    if hot_keys := estimate_hot_keys(versions, "NVD_CVE_ID"):
        is_hot = is_in("NVD_CVE_ID", hot_keys)
        latest_hot_rows = upsert(versions.filter(is_hot), within=["source_date"])
        versions = versions.filter(f"({is_hot}) IS NOT TRUE").unionByName(
            latest_hot_rows
        )
    return versions.repartition("NVD_CVE_ID")


def build_snapshots(
    versions: DataFrame, targets_by_source: Mapping[date, Sequence[date]]
) -> DataFrame:
    """Build multiple snapshots from flat rows, given a mapping from ``source_date`` to target snapshot dates.

    The latest row per CVE and source date is valid until that CVE's next source date. One shuffle and sort compute
    both, and the result is checkpointed, so selecting a single snapshot needs no further shuffle or sort.
    """
    next_source_date = (
        "lead(source_date) OVER (PARTITION BY NVD_CVE_ID ORDER BY source_date)"
    )
    history = checkpoint(
        extend(
            upsert(_repartition_by_cve(versions), within=["source_date"]),
            replaced_on=next_source_date,
        )
    )
    exploded = explode_target_days(
        history, "source_date", targets_by_source, "snapshot_date"
    )
    return exploded.filter("replaced_on IS NULL OR snapshot_date < replaced_on").drop(
        "source_date", "replaced_on"
    )


def summarise_snapshot_changes(
    snapshots: DataFrame, snapshot_dates: Sequence[date], calendar: RunCalendar
) -> DataFrame:
    """Count the CVEs in each run's snapshot, and those added, replaced and dropped since the previous snapshot."""
    sentinel_date = date.min
    changes = compare_with_previous(
        snapshots,
        [sentinel_date, *snapshot_dates],
        day="snapshot_date",
        key="NVD_CVE_ID",
        value="entry_id",
        order="~entry_id",
        few_repeats=True,
    )
    counts = aggregate(
        union_by_name(
            [
                changes,
                create_days_df(snapshots.sparkSession, calendar.days, "snapshot_date"),
            ]
        ),
        "snapshot_date",
        n_cves="count(new)",
        n_added="count_if(old IS NULL AND new IS NOT NULL)",
        n_replaced="count_if(old != new)",
        n_dropped="count_if(old IS NOT NULL AND new IS NULL)",
    )
    return counts.filter(is_in("snapshot_date", calendar.days)).selectExpr(
        "snapshot_date",
        f"IF({is_in('snapshot_date', calendar.rebuilds)}, 'rebuild', 'update') AS run_kind",
        f"{previous_day('snapshot_date', snapshot_dates)} AS previous_date",
        "* EXCEPT (snapshot_date)",
    )


def find_rebuild_drift(
    entries: DataFrame, calendar: RunCalendar, day: date
) -> DataFrame:
    """Find the CVEs that differ between a full rebuild and an incremental update on ``day``.

    ``lingering`` CVEs appear only in the update, ``missed`` CVEs appear only in the rebuild, and ``outdated`` CVEs
    differ in date, status, vector or patch flag. Both snapshots are computed in a single aggregation.
    """
    incremental_rows = nvd.flatten_entries(
        entries.filter(f"run_date = {literal(day)} AND {nvd.in_change_window()}")
    )
    updated = union_by_name(
        [
            select_upsert_rows(entries, calendar, calendar.cycle(day - timedelta(1))),
            incremental_rows,
        ]
    )
    rebuilt = nvd.flatten_entries(entries.filter(f"run_date = {literal(day)}"))
    versions = project(
        union_by_name(
            [extend(updated, is_rebuilt="false"), extend(rebuilt, is_rebuilt="true")]
        ),
        "is_rebuilt",
        CVE_ID="NVD_CVE_ID",
        version=struct(
            run_date="run_date",
            entry_id="entry_id",
            state="struct(NVD_Date_Updated, NVD_Vulnerability_Status, NVD_vectorString, NVD_Patch)",
        ),
    )
    latest_versions = aggregate(
        versions,
        "CVE_ID",
        updated="max(IF(is_rebuilt, NULL, version))",
        rebuilt="max(IF(is_rebuilt, version, NULL))",
    )
    return project(
        latest_versions.filter("NOT updated.state <=> rebuilt.state"),
        "CVE_ID",
        drift="CASE WHEN rebuilt IS NULL THEN 'lingering' WHEN updated IS NULL THEN 'missed' ELSE 'outdated' END",
        updated_entry_id="updated.entry_id",
        rebuilt_entry_id="rebuilt.entry_id",
    )
