"""Load the threat intelligence feeds, failing on empty feeds and recording corrupt downloads."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from vulnsift.errors import EmptyFeedError
from vulnsift.frames import project, union_by_name
from vulnsift.functions.sql import literal
from vulnsift.operators import catalogue, epss, kev
from vulnsift.operators.mentions import (
    MENTION_FEEDS,
    WRAPPED_FEEDS,
    MentionFeed,
    extract_mentions,
)
from vulnsift.plans import evidence
from vulnsift.policy import DEFAULT_POLICY, EPSS_THRESHOLD, Policy
from vulnsift.session import run_concurrently, observe_counts
from vulnsift.sources.tables import Feeds
from vulnsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _is_empty(rows: DataFrame) -> bool:
    """Return whether the DataFrame is empty.

    Stops at the first non-empty partition, whereas ``isEmpty`` starts scanning every partition.
    """
    return not rows.select().take(1)


def require_rows(**feeds: DataFrame) -> None:
    """Raise `EmptyFeedError` listing any empty feeds. Each feed is read only up to its first row."""
    spark = next(iter(feeds.values())).sparkSession
    empty_flags = run_concurrently(
        spark, *(partial(_is_empty, df) for df in feeds.values())
    )
    if empty_feeds := [name for name, is_empty in zip(feeds, empty_flags) if is_empty]:
        raise EmptyFeedError(*empty_feeds)


def require_non_empty(feed: str, rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, or raise `EmptyFeedError` if it is empty."""
    if _is_empty(rows):
        raise EmptyFeedError(feed)
    return rows


def load_kev(feeds: Feeds, run_date: date) -> DataFrame:
    """Load the latest KEV edition on or before the run date, deduplicated by CVE."""
    return kev.deduplicate_by_cve(
        require_non_empty("kev", evidence.kev_edition(feeds, run_date))
    )


def load_epss(
    feeds: Feeds, run_date: date, threshold: float = EPSS_THRESHOLD
) -> DataFrame:
    """Load one EPSS score per CVE for the run date, falling back to the previous day."""
    return epss.to_signals(
        require_non_empty("epss", evidence.load_epss_lines(feeds, run_date)), threshold
    )


def store_downloads(
    feed: str, downloads: DataFrame, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Write a feed's downloads, recording which were skipped and why, and return the stored rows."""
    table = warehouse.downloads(feed)
    # Decoded downloads are small, so rebalance to avoid writing one tiny file per task.
    observed_df, observation = observe_counts(
        downloads.hint("rebalance"), n_damaged="problem IS NOT NULL"
    )
    stored_df = table.write(observed_df, run_date)
    if n_corrupt := observation.get["n_damaged"]:
        log.warning(
            "%d damaged downloads or lines, listed in %s",
            n_corrupt,
            table.folder.location,
        )
    return stored_df


def decode_downloads(
    feed: MentionFeed, raw_df: DataFrame, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Decode a wrapped feed and store its findings, with one row per malformed line.

    A download's CVE IDs appear only on its first row.
    """
    exploded_df = feed.findings(raw_df).selectExpr(
        "*", "posexplode_outer(broken_lines) AS (position, line_no)"
    )
    df = project(
        exploded_df,
        "feed",
        "download",
        "problem",
        "line_no",
        cve_ids="IF(position > 0, NULL, cve_ids)",
    )
    return store_downloads(feed.name, df, warehouse, run_date)


def load_mention_findings(
    feeds: Feeds, warehouse: Warehouse, run_date: date
) -> dict[str, DataFrame]:
    """Load each mention feed's findings. Wrapped feeds are decoded once, and all corrupt downloads are recorded."""

    def load_findings(feed: MentionFeed) -> DataFrame:
        raw_df = feeds.table(feed.table)
        return (
            decode_downloads(feed, raw_df, warehouse, run_date)
            if feed.download
            else feed.findings(raw_df)
        )

    unreadable_files = feeds.unreadable_files().items()
    results = run_concurrently(
        feeds.spark,
        *(partial(load_findings, feed) for feed in MENTION_FEEDS),
        *(
            partial(store_downloads, f"{feed}_files", df, warehouse, run_date)
            for feed, df in unreadable_files
        ),
    )
    return {feed.name: df for feed, df in zip(MENTION_FEEDS, results)}


def load_mentions(
    feed: MentionFeed, feeds: Feeds, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Load a mention feed, aggregated to one row per ID with its signal and ``n_mentions``."""
    raw_df = feeds.table(feed.table)
    if feed.download:
        decoded_df = decode_downloads(
            feed, feed.without_repeats(raw_df), warehouse, run_date
        )
        return feed.count(require_non_empty(feed.name, extract_mentions([decoded_df])))
    # Check for emptiness before deduplicating, so the check stops at the first mention and avoids a shuffle.
    require_non_empty(feed.name, extract_mentions([feed.findings(raw_df)]))
    return feed.count(extract_mentions([feed.findings(feed.without_repeats(raw_df))]))


def load_enriched(
    feeds: Feeds, run_date: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate that no feed is empty, then return the catalogues enriched with all ten signals."""
    inputs = evidence.load_evidence(feeds, run_date, policy)
    mentions_by_feed = {
        feed.name: inputs.mentions.filter(f"feed = {literal(feed.name)}")
        for feed in MENTION_FEEDS
    }
    require_rows(
        nvd=inputs.nvd,
        mitre=inputs.mitre,
        kev=inputs.kev,
        epss=inputs.epss,
        **mentions_by_feed,
    )
    return catalogue.enrich(inputs, policy.epss_threshold)


def _select_corrupt_downloads(feeds: Feeds, feed: MentionFeed) -> DataFrame:
    read_fn = feed.read_keeping_content or feed.read
    corrupt_df = read_fn(feeds.table(feed.table)).filter("problem IS NOT NULL")
    return project(
        corrupt_df,
        feed=literal(feed.name),
        download=feed.download,
        reason="problem",
        content="binary(content)",
    )


def quarantine_downloads(
    feeds: Feeds, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Write each corrupt envelope and archive to the quarantine table with its raw content and failure reason."""
    corrupt_df = union_by_name(
        _select_corrupt_downloads(feeds, feed) for feed in WRAPPED_FEEDS
    )
    return warehouse.quarantine.write(
        corrupt_df.dropDuplicates(["feed", "download"]), run_date
    )
