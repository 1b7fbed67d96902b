"""Streaming jobs for the watchlist. Each job stores its tables and checkpoint under ``location``.

Key skew cannot be measured in advance on a stream, so ``hot`` supplies the hot CVE keys found in existing listings.
"""

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, first_per_key, project
from vulnsift.functions.cvss.severity import is_urgent
from vulnsift.functions.dates import hour_start
from vulnsift.functions.sql import inline_structs, struct
from vulnsift.operators.skew import HotKeys, salted_join
from vulnsift.sources.storage import generate_sortable_id
from vulnsift.streaming.job import (
    StreamJob,
    create_append_job,
    create_foreach_batch_writer,
)
from vulnsift.streaming.live_table import LiveTable


def urgent_alerts(
    listings: DataFrame, location: str, report: DataFrame, hot: HotKeys
) -> StreamJob:
    """Append an alert for each listing whose CVE is still urgent in ``report``, deduplicated by ``watch_id``."""
    # Materialise the urgent CVEs once, since every micro-batch rereads them. This also gives Spark size statistics.
    urgent_df = report.filter(is_urgent("temporal_severity"))
    details_df = project(
        urgent_df, "temporal_score", "temporal_severity", "KEV", cve_id="CVE_ID"
    )
    lookup_path = f"{location}/urgent_cves/{generate_sortable_id()}"
    details_df.write.parquet(lookup_path)
    lookup_df = report.sparkSession.read.schema(details_df.schema).parquet(lookup_path)

    matched_df = salted_join(
        listings, lookup_df, ["cve_id"], "inner", hot=hot, spread_by="watch_id"
    )
    alerts_df = matched_df.select(
        "watch_id",
        "team_id",
        "asset_id",
        "cve_id",
        "temporal_score",
        "temporal_severity",
        "KEV",
    )
    return create_append_job(alerts_df.dropDuplicates(["watch_id"]), location)


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["hour_start", "cve_id"], "batch_id DESC")


def hourly_counts(
    listings: DataFrame, location: str, edition: DataFrame, hot: HotKeys
) -> StreamJob:
    """Maintain hourly counts of listings and distinct teams per known-exploited CVE. Late rows update past hours.

    Structured Streaming does not support distinct counts, so each listing is exploded into a listing row and a team
    row, which are deduplicated and then counted. State entries stay a fixed size however often a CVE is listed.
    """
    exploited_df = project(edition, cve_id="CVE_ID")
    timestamped_df = listings.filter("listed_at IS NOT NULL")
    matched_df = salted_join(
        timestamped_df,
        exploited_df,
        ["cve_id"],
        "left_semi",
        hot=hot,
        spread_by="watch_id",
    )
    explode_expr = inline_structs(
        [struct(is_team="false", id="watch_id"), struct(is_team="true", id="team_id")]
    )
    deduplicated_df = project(
        matched_df, "cve_id", explode_expr, hour_start=hour_start("listed_at")
    ).dropDuplicates()
    counts_df = aggregate(
        deduplicated_df,
        "hour_start",
        "cve_id",
        n_listings="count_if(NOT is_team)",
        n_teams="count_if(is_team)",
    )
    table = LiveTable(
        listings.sparkSession, f"{location}/table", counts_df.schema, _get_latest_counts
    )
    return StreamJob(
        create_foreach_batch_writer(counts_df, location, table.upsert, mode="update"),
        table.read,
    )
