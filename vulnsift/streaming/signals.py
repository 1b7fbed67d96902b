"""Streaming jobs for threat intelligence feeds. Each job stores its tables and checkpoint under ``location``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, first_per_key
from vulnsift.operators import epss
from vulnsift.operators.catalogue import build_mention_flags
from vulnsift.operators.mentions import MENTION_FEEDS, extract_mentions
from vulnsift.policy import EPSS_THRESHOLD
from vulnsift.streaming.job import StreamJob, create_foreach_batch_writer
from vulnsift.streaming.live_table import LiveTable

_SIGNAL_COLUMNS = [feed.signal for feed in MENTION_FEEDS]


def _merge_signal_flags(rows: DataFrame) -> DataFrame:
    return aggregate(
        rows, "CVE_ID", **{flag: f"max({flag})" for flag in _SIGNAL_COLUMNS}
    )


def mention_table(streams: Mapping[str, DataFrame], location: str) -> StreamJob:
    """Track which of the six mention feeds have ever referenced each CVE. ``streams`` is keyed by landed table name."""
    mentions_df = extract_mentions(
        feed.findings(streams[feed.table])
        for feed in MENTION_FEEDS
        if feed.table in streams
    )
    table = LiveTable(
        mentions_df.sparkSession,
        f"{location}/table",
        build_mention_flags(mentions_df).schema,
        _merge_signal_flags,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(build_mention_flags(batch_df), batch_id)

    return StreamJob(
        create_foreach_batch_writer(mentions_df, location, process_batch),
        lambda: extend(table.read(), n_feeds=" + ".join(_SIGNAL_COLUMNS)),
    )


def _get_latest_states(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["CVE_ID"], "batch_id DESC")


def probability_alerts(
    lines: DataFrame, location: str, threshold: float = EPSS_THRESHOLD
) -> StreamJob:
    """Maintain an alert for every CVE whose daily EPSS probability has ever reached the threshold.

    Daily scores are retained because a late record can supersede any day's score and retract an alert. Alerts are
    recomputed only for CVEs in the current batch, and written only for those with a stored score that reaches the
    threshold.
    """
    spark = lines.sparkSession
    scores_df = epss.select_score_lines(lines)
    scores_table = LiveTable(
        spark,
        f"{location}/daily_scores",
        scores_df.schema,
        epss.daily_scores,
        lookup_key="CVE_ID",
    )
    alerts_table = LiveTable(
        spark,
        f"{location}/table",
        epss.compute_alert_states(scores_df, threshold).schema,
        _get_latest_states,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.upsert(epss.daily_scores(batch_df), batch_id)
        affected_df = extend(
            scores_table.touched_by_last_batch(),
            peak="max(EPSS) OVER (PARTITION BY CVE_ID)",
        )
        candidates_df = affected_df.filter(epss.above("peak", threshold))
        alerts_table.upsert(
            epss.compute_alert_states(epss.daily_scores(candidates_df), threshold),
            batch_id,
        )

    return StreamJob(
        create_foreach_batch_writer(scores_df, location, process_batch),
        lambda: alerts_table.read().filter("n_days_above > 0"),
    )
