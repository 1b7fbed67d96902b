"""Refresh the NVD snapshot table with daily upserts, and a full rebuild monthly or after a missed run."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from vulnsift.days import group_days_by_source
from vulnsift.errors import EmptyFeedError
from vulnsift.frames import extend, first_per_key
from vulnsift.functions.sql import literal, is_in
from vulnsift.operators import nvd_audit, nvd_snapshots
from vulnsift.operators.nvd_snapshots import RunCalendar
from vulnsift.plans.evidence import load_nvd_calendar, load_nvd_calendar_for_date
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.session import run_concurrently, observe_counts
from vulnsift.sources.dated_table import DatedTable, Draft, PublishFn
from vulnsift.sources.tables import Feeds
from vulnsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_incomplete_fetches(
    entries_df: DataFrame, run_dates: Collection[date], warehouse: Warehouse
) -> None:
    """Record the incomplete NVD fetches of the given runs, and log a warning if there are any.

    Incomplete fetches are still used as is; overlapping later runs or the next rebuild fill the gaps.
    """
    incomplete_df, observation = observe_counts(
        nvd_audit.short_fetches(entries_df.filter(is_in("run_date", run_dates)))
    )
    warehouse.short_fetches.stage(incomplete_df, *run_dates).publish()
    if n_incomplete := observation.get["n_rows"]:
        log.warning(
            "%d NVD fetches came short, listed in %s",
            n_incomplete,
            warehouse.short_fetches.folder.location,
        )


def _publish_unless_empty(
    df: DataFrame, snapshots: DatedTable, snapshot_date: date, publish: PublishFn
) -> DataFrame:
    observed_df, observation = observe_counts(df)
    draft = snapshots.stage(observed_df, snapshot_date)
    if not observation.get["n_rows"]:
        raise EmptyFeedError("nvd")
    publish(draft)
    return draft.read()


def _build_snapshots_for_dates(
    dates: Sequence[date],
    entries_df: DataFrame,
    calendar: RunCalendar,
    snapshots: DatedTable,
    policy: Policy,
) -> DataFrame:
    """Build each date's snapshot incrementally from the latest published snapshot before it."""
    base_snapshots, runs = calendar.ingredients(dates, snapshots.published())
    changes_df = nvd_snapshots.select_upsert_rows(entries_df, calendar, runs, policy)
    versions_df = extend(changes_df, source_date="run_date")
    if base_snapshots:
        base_df = snapshots.read(*base_snapshots, schema=changes_df.schema)
        versions_df = versions_df.unionByName(
            base_df.withColumnRenamed("snapshot_date", "source_date")
        )
    if len(dates) == 1:
        return extend(
            nvd_snapshots.upsert(versions_df.drop("source_date")),
            snapshot_date=literal(dates[0]),
        )
    return nvd_snapshots.build_snapshots(versions_df, base_snapshots | runs)


def _backfill_snapshots(
    dates: Sequence[date],
    entries_df: DataFrame,
    calendar: RunCalendar,
    snapshots: DatedTable,
    policy: Policy,
) -> None:
    """Stage the snapshots for ``dates`` one rebuild cycle (at most a month) at a time, then publish them all.

    Each snapshot is streamed to its files by a separate write. A single write would sort by date, buffering a copy of
    each row for every day on which it is valid.
    """
    drafts = []
    for cycle_dates in group_days_by_source(
        dates, lambda day: calendar.cycle(day)[0]
    ).values():
        df = _build_snapshots_for_dates(
            cycle_dates, entries_df, calendar, snapshots, policy
        )
        writes = (
            partial(snapshots.stage, df.filter(f"snapshot_date = {literal(day)}"), day)
            for day in cycle_dates
        )
        drafts += run_concurrently(snapshots.spark, *writes)
    for draft in drafts:
        draft.publish()


def load_full_listing(feeds: Feeds, warehouse: Warehouse, run_date: date) -> DataFrame:
    """Write all usable entries of one run as that day's snapshot, and return it. Rows are not deduplicated by CVE."""
    entries_df = feeds.table("nvd_entries")
    flat_df = nvd_snapshots.select_upsert_rows(
        entries_df, RunCalendar([run_date]), [run_date]
    )
    deduplicated_df = first_per_key(flat_df, ["entry_id"], "run_date")
    snapshot_df, _ = run_concurrently(
        feeds.spark,
        lambda: _publish_unless_empty(
            deduplicated_df, warehouse.nvd_snapshots(), run_date, Draft.publish
        ),
        lambda: report_incomplete_fetches(entries_df, [run_date], warehouse),
    )
    return snapshot_df


def refresh_nvd(
    feeds: Feeds,
    warehouse: Warehouse,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
    *,
    catch_up: bool = True,
    publish: PublishFn = Draft.publish,
) -> DataFrame:
    """Write the snapshot for the latest run on or before ``run_date``, and return the stored rows.

    Args:
        catch_up: Backfill missing snapshots for earlier runs first. If false, their changes are still applied
            to the new snapshot, but their own snapshots are not written.
        publish: Callback that receives the staged snapshot, so callers can run further checks before publishing it.
    """
    entries_df = feeds.table("nvd_entries")
    snapshots = warehouse.nvd_snapshots(policy)
    calendar = (
        load_nvd_calendar(feeds)
        if catch_up
        else load_nvd_calendar_for_date(feeds, run_date)
    )
    if not (cycle_dates := calendar.cycle(run_date)):
        raise EmptyFeedError("nvd")
    snapshot_date = cycle_dates[-1]
    published = snapshots.published()
    if snapshot_date < run_date and snapshot_date in published:
        log.warning(
            "no NVD entries landed on %s; using the snapshot of %s",
            run_date,
            snapshot_date,
        )
        return nvd_snapshots.upsert(snapshots.read(snapshot_date))
    missing_dates = (
        [day for day in calendar.days if day < snapshot_date and day not in published]
        if catch_up
        else []
    )

    def write_snapshots() -> DataFrame:
        _backfill_snapshots(missing_dates, entries_df, calendar, snapshots, policy)
        df = _build_snapshots_for_dates(
            [snapshot_date], entries_df, calendar, snapshots, policy
        )
        return _publish_unless_empty(df, snapshots, snapshot_date, publish)

    _, new_runs = calendar.ingredients([*missing_dates, snapshot_date], published)
    snapshot_df, _ = run_concurrently(
        feeds.spark,
        write_snapshots,
        lambda: report_incomplete_fetches(entries_df, new_runs, warehouse),
    )
    return snapshot_df


def keep_ledger(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Backfill all missing snapshots, and return a summary of snapshot changes per run."""
    entries_df = feeds.table("nvd_entries")
    calendar = load_nvd_calendar(feeds)
    snapshots = warehouse.nvd_snapshots()
    missing_dates = sorted(set(calendar.days).difference(snapshots.published()))
    _backfill_snapshots(missing_dates, entries_df, calendar, snapshots, DEFAULT_POLICY)
    empty_df = extend(
        nvd_snapshots.select_upsert_rows(entries_df, calendar, runs=[]),
        snapshot_date="run_date",
    )
    stored_dates = list(snapshots.published())
    return nvd_snapshots.summarise_snapshot_changes(
        snapshots.read(schema=empty_df.schema) if stored_dates else empty_df,
        stored_dates,
        calendar,
    )
