"""Audit reports for the NVD feed: download completeness, backlog per source and entry version history."""

from datetime import date

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, first_per_key, project
from vulnsift.functions.dates import parse_leading_date
from vulnsift.functions.sql import literal, is_in, struct
from vulnsift.operators import nvd
from vulnsift.operators.nvd_snapshots import NEWEST_FIRST
from vulnsift.operators.temporal import PENDING_STATUSES
from vulnsift.session import checkpoint

_BLOCK_KEYS = ("run_date", "fetch_id", "block")


def _select_entry_positions(entries: DataFrame) -> DataFrame:
    return entries.select(
        "entry_id", "run_date", "fetch_id", "start_index", "total_results"
    ).distinct()


def short_fetches(entries: DataFrame) -> DataFrame:
    """Return the fetches that received fewer entries than the ``total_results`` of their first page."""
    fetches = aggregate(
        _select_entry_positions(entries),
        "run_date",
        "fetch_id",
        n_received="count(*)",
        n_announced="min_by(total_results, struct(start_index, entry_id))",
    )
    return fetches.filter("n_received < n_announced")


def _compute_block_context(pages: DataFrame) -> DataFrame:
    """Compute the preceding entry count, previous end offset and fetch totals for each block of pages."""
    blocks = aggregate(
        pages,
        *_BLOCK_KEYS,
        n_entries="sum(n_entries)",
        announced="min_by(announced, start_index)",
        end_index="max_by(start_index + n_entries, start_index)",
    )
    fetch_window = "PARTITION BY run_date, fetch_id ORDER BY block"
    return project(
        blocks,
        *_BLOCK_KEYS,
        n_before=f"sum(n_entries) OVER ({fetch_window}) - n_entries",
        end_before=f"lag(end_index, 1, 0) OVER ({fetch_window})",
        n_announced=f"first(announced) OVER ({fetch_window})",
        n_in_fetch=f"sum(n_entries) OVER ({fetch_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )


def audit_page_completeness(entries: DataFrame, block_bits: int = 22) -> DataFrame:
    """Return each page's entry count, cumulative progress towards the expected total, and preceding offset gap.

    A full listing is a single fetch, so running totals are computed within blocks of ``2 ** block_bits`` offsets.
    The window partitioned by fetch then holds only one summary row per block.
    """
    page_aggs = dict(n_entries="count(*)", announced="min_by(total_results, entry_id)")
    page_counts = checkpoint(
        aggregate(
            _select_entry_positions(entries),
            "run_date",
            "fetch_id",
            "start_index",
            **page_aggs,
        )
    )
    pages = extend(page_counts, block=f"shiftright(start_index, {block_bits})")
    block_window = f"OVER (PARTITION BY {', '.join(_BLOCK_KEYS)} ORDER BY start_index)"
    progress = extend(
        pages.join(_compute_block_context(pages), list(_BLOCK_KEYS)),
        n_received=f"n_before + sum(n_entries) {block_window}",
        expected_index=f"coalesce(lag(start_index + n_entries) {block_window}, end_before)",
    )
    return project(
        progress,
        "run_date",
        "fetch_id",
        "start_index",
        "n_entries",
        "n_received",
        "n_announced",
        pct_done="try_divide(100D * n_received, n_announced)",
        gap_before="start_index - expected_index",
        fetch_complete="(n_in_fetch >= n_announced) IS TRUE",
    )


def summarise_source_backlog(entries: DataFrame, as_of: date) -> DataFrame:
    """Return the total, pending and unscored CVE counts per source, and the median age of its pending CVEs.

    The median is exact. It is computed from a histogram, so even the largest source needs one row per distinct age.
    """
    entry_statuses = project(
        entries.filter("cve_id != ''"),
        "cve_id",
        "run_date",
        "entry_id",
        source_identifier="coalesce(source_identifier, '')",
        is_pending=is_in("vuln_status", PENDING_STATUSES),
        is_unscored=f"{nvd.outcome_expr()} = 'unscored'",
        days_public=f"datediff({literal(as_of)}, {parse_leading_date('published')})",
    )
    histogram = aggregate(
        extend(
            first_per_key(entry_statuses, ["cve_id"], NEWEST_FIRST),
            age="IF(is_pending, days_public, NULL)",
        ),
        "source_identifier",
        "age",
        n_cves="count(*)",
        n_pending="count_if(is_pending)",
        n_unscored="count_if(is_unscored)",
        n_aged="count(age)",
    )
    cumulative = extend(
        histogram,
        n_up_to="sum(n_aged) OVER (PARTITION BY source_identifier ORDER BY age)",
        n_ages="sum(n_aged) OVER (PARTITION BY source_identifier)",
    )
    lower_median = "min(IF(2 * n_up_to >= n_ages, age, NULL))"
    upper_median = "min(IF(2 * n_up_to > n_ages, age, NULL))"
    return aggregate(
        cumulative,
        "source_identifier",
        n_cves="sum(n_cves)",
        n_pending="sum(n_pending)",
        n_unscored="sum(n_unscored)",
        median_pending_days=f"({lower_median} + {upper_median}) / 2D",
    )


def build_version_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each CVE's status, vector and patch flag, using run dates as validity bounds.

    Entries are first deduplicated by CVE and run, so each window partition holds at most one row per day.
    """
    states = project(
        entries.filter("cve_id != ''"),
        "cve_id",
        "run_date",
        "entry_id",
        state=struct(
            vuln_status="vuln_status",
            vector_string=f"{nvd.chosen_metric_expr()}.cvssData.vectorString",
            has_patch=nvd.has_patch(),
        ),
    )
    daily_states = aggregate(
        states, "cve_id", "run_date", state="max_by(state, entry_id)"
    )
    cve_window = "OVER (PARTITION BY cve_id ORDER BY run_date)"
    state_changes = extend(daily_states, earlier=f"lag(state) {cve_window}").filter(
        "NOT state <=> earlier"
    )
    return project(
        state_changes,
        "cve_id",
        version_no=f"row_number() {cve_window}",
        valid_from="run_date",
        valid_to=f"lead(run_date) {cve_window}",
        vuln_status="state.vuln_status",
        vector_string="state.vector_string",
        has_patch="state.has_patch",
    )
