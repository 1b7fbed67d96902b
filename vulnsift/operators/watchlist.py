"""Enrich and aggregate the watchlist of CVEs that teams list against their assets.

The watchlist is the largest and most skewed table: one popular CVE or one large team can account for a third of it.
Joins on CVE are salted for the ids in ``hot`` (see `find_hot_cves`), and per-team results are pre-aggregated on a finer
key. Rows with the same ``watch_id`` are resent duplicates. Ids are matched exactly, without normalization.
"""

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, project, top_per_key
from vulnsift.functions.cve_ids import is_well_formed, normalize_id, normalize_hyphens
from vulnsift.functions.cvss.severity import is_urgent
from vulnsift.functions.sql import is_in, inline_structs, struct
from vulnsift.operators import epss, kev
from vulnsift.operators.skew import HotKeys, find_hot_keys, salted_join
from vulnsift.session import checkpoint


def find_hot_cves(listings: DataFrame) -> HotKeys:
    """Find the CVE ids that are listed often enough to need salting in joins."""
    return find_hot_keys(listings, "cve_id")


def _left_join_by_cve(
    listings: DataFrame, lookup_df: DataFrame, hot: HotKeys, *extra_keys: str
) -> DataFrame:
    """Deduplicate the listings and left-join them to a lookup table on CVE id and any extra keys."""
    return salted_join(
        listings.distinct(),
        lookup_df,
        ["cve_id", *extra_keys],
        "left",
        hot=hot,
        spread_by="watch_id",
    )


def filter_to_watchlist(listings: DataFrame, df: DataFrame) -> DataFrame:
    """Filter a loaded feed or report to rows whose ``CVE_ID`` is on the watchlist, without duplicating rows."""
    # Checkpoint the ids so they reach the join directly from a shuffle, which lets Spark split a skewed CVE's partition.
    return df.join(
        checkpoint(project(listings, CVE_ID="cve_id").distinct()), "CVE_ID", "left_semi"
    )


def feeds_knowing(listings: DataFrame, holdings: DataFrame, hot: HotKeys) -> DataFrame:
    """Count listings per team, CVE and feed that contains the CVE. ``holdings`` has ``(feed, CVE_ID)`` rows."""
    listing_counts_df = aggregate(
        listings.filter("cve_id != ''"),
        "team_id",
        "cve_id",
        n_listings="count(DISTINCT watch_id)",
    )
    feed_cves_df = project(holdings, "feed", cve_id="CVE_ID").distinct()
    matched_df = salted_join(
        listing_counts_df,
        feed_cves_df,
        ["cve_id"],
        "inner",
        hot=hot,
        spread_by="team_id",
    )
    return matched_df.select("team_id", "cve_id", "feed", "n_listings")


def with_kev_flags(listings: DataFrame, edition: DataFrame, hot: HotKeys) -> DataFrame:
    """Flag whether each listing's CVE is in the given KEV edition and whether it is linked to ransomware."""
    flags_df = project(
        kev.deduplicate_by_cve(edition), cve_id="CVE_ID", flag="Ransomware_Affiliation"
    )
    return project(
        _left_join_by_cve(
            listings.select("watch_id", "team_id", "cve_id"), flags_df, hot
        ),
        "watch_id",
        "team_id",
        "cve_id",
        in_kev="flag IS NOT NULL",
        Ransomware_Affiliation="coalesce(flag, 0)",
    )


def with_probability(
    listings: DataFrame, file_lines: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add each listing's ``EPSS`` score from the dated lines of one file. Missing scores are null, never 0."""
    lookup_df = project(epss.daily_scores(file_lines), "EPSS", cve_id="CVE_ID")
    joined_df = _left_join_by_cve(
        listings.select("watch_id", "team_id", "cve_id"), lookup_df, hot
    )
    return joined_df.select("watch_id", "team_id", "cve_id", "EPSS")


def with_probability_as_listed(
    listings: DataFrame, lines: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add each listing's ``EPSS`` score as of the date it was listed.

    The file date depends only on the listing date, so resolving it first turns the as-of lookup into an equi-join.
    """
    file_dates = epss.list_file_dates(lines)
    listed_date = "CAST(listed_at AS DATE)"
    previous_date = "date_sub(CAST(listed_at AS DATE), 1)"
    file_date_expr = f"CASE WHEN {is_in(listed_date, file_dates)} THEN {listed_date} WHEN {is_in(previous_date, file_dates)} THEN {previous_date} END"
    scores_df = epss.daily_scores(epss.select_score_lines(lines, file_dates))
    lookup_df = project(scores_df, "EPSS", cve_id="CVE_ID", data_date="score_date")
    joined_df = _left_join_by_cve(
        project(listings, "watch_id", "cve_id", data_date=file_date_expr),
        lookup_df,
        hot,
        "data_date",
    )
    return joined_df.select("watch_id", "cve_id", "data_date", "EPSS")


def priorities(
    listings: DataFrame, report: DataFrame, hot: HotKeys, count: int = 20
) -> DataFrame:
    """Return each team's top scored CVEs, ranked by temporal score and then EPSS, with affected asset counts."""
    score_columns = ("base_score", "temporal_score", "temporal_severity", "EPSS")
    asset_counts_df = aggregate(
        listings.filter("cve_id != ''"),
        "team_id",
        "cve_id",
        n_assets="count(DISTINCT asset_id)",
    )
    scored_df = project(
        report.filter("temporal_score IS NOT NULL"), *score_columns, cve_id="CVE_ID"
    )
    matched_df = salted_join(
        asset_counts_df, scored_df, ["cve_id"], "inner", hot=hot, spread_by="team_id"
    )
    top_df = top_per_key(
        matched_df,
        ["team_id"],
        "temporal_score DESC, EPSS DESC NULLS LAST, cve_id",
        count,
    )
    return top_df.selectExpr(
        "team_id", "place", "cve_id AS CVE_ID", *score_columns, "n_assets"
    )


def exposure(listings: DataFrame, report: DataFrame, hot: HotKeys) -> DataFrame:
    """Count each team's urgent CVEs and affected assets, before and after rescoring. Counts are exact.

    Seven distinct aggregates would expand every row seven times. They cover only three entity types, so each
    listing is exploded into a listing row, a CVE row and an asset row, which are deduplicated in one aggregation.
    """
    urgency_df = project(
        report.filter("temporal_score IS NOT NULL"),
        cve_id="CVE_ID",
        was_urgent=is_urgent("base_severity"),
        is_urgent=is_urgent("temporal_severity"),
    )
    joined_df = salted_join(
        listings, urgency_df, ["cve_id"], "left", hot=hot, spread_by="watch_id"
    )
    entity_structs = [
        struct(listing="watch_id", cve="NULL", asset="NULL"),
        struct(listing="NULL", cve="nullif(cve_id, '')", asset="NULL"),
        struct(
            listing="NULL",
            cve="NULL",
            asset="IF(was_urgent OR is_urgent, asset_id, NULL)",
        ),
    ]
    entities_df = aggregate(
        joined_df.selectExpr(
            "team_id", "was_urgent", "is_urgent", inline_structs(entity_structs)
        ),
        "team_id",
        "listing",
        "cve",
        "asset",
        was_urgent="max(was_urgent)",
        is_urgent="max(is_urgent)",
    )
    return aggregate(
        entities_df,
        "team_id",
        n_listings="count(listing)",
        n_cves="count(cve)",
        n_unscored="count_if(cve IS NOT NULL AND is_urgent IS NULL)",
        n_urgent_base="count_if(cve IS NOT NULL AND was_urgent)",
        n_urgent_temporal="count_if(cve IS NOT NULL AND is_urgent)",
        n_assets_base="count_if(asset IS NOT NULL AND was_urgent)",
        n_assets_temporal="count_if(asset IS NOT NULL AND is_urgent)",
    )


def overdue(listings: DataFrame, past_due: DataFrame, hot: HotKeys) -> DataFrame:
    """Return each team's overdue CVEs, with the days overdue and the number of affected assets."""
    due_dates_df = project(past_due, "due_date", "days_overdue", cve_id="CVE_ID")
    matched_df = salted_join(
        listings, due_dates_df, ["cve_id"], "inner", hot=hot, spread_by="watch_id"
    )
    return aggregate(
        matched_df,
        "team_id",
        "cve_id",
        "due_date",
        "days_overdue",
        n_assets="count(DISTINCT asset_id)",
    )


def suggest_id_corrections(listings: DataFrame, report: DataFrame) -> DataFrame:
    """Find malformed ids that match a catalogued CVE after normalizing case, padding and hyphens.

    Listings are aggregated before the join, so even a hot CVE contributes only one row per malformed variant.
    """
    malformed_df = listings.filter(f"NOT {is_well_formed('cve_id')}")
    variant_counts_df = aggregate(
        malformed_df,
        "cve_id",
        n_listings="count(DISTINCT watch_id)",
        n_teams="count(DISTINCT team_id)",
    )
    normalized_df = extend(
        variant_counts_df, likely_id=normalize_hyphens(normalize_id("cve_id"))
    ).filter("likely_id != cve_id")
    catalogued_df = project(
        report.filter("CVE_TrueUp_Missing IS NOT NULL"),
        "temporal_severity",
        likely_id="CVE_ID",
    )
    matched_df = normalized_df.join(catalogued_df, "likely_id")
    return matched_df.select(
        "cve_id", "likely_id", "temporal_severity", "n_listings", "n_teams"
    )


def estimate_reach(listings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return approximate distinct asset and team counts for each listed CVE, and when it was last listed.

    HyperLogLog sketches are small and nearly exact for rare CVEs, and have a fixed size for frequent ones.
    With 14 bits their standard error is 0.8%.
    """
    return aggregate(
        listings.filter("cve_id != ''"),
        "cve_id",
        n_assets=f"hll_sketch_estimate(hll_sketch_agg(asset_id, {precision_bits}))",
        n_teams=f"hll_sketch_estimate(hll_sketch_agg(team_id, {precision_bits}))",
        last_listed_at="max(listed_at)",
    )


def find_heavy_hitters(listings: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return exact counts for CVEs with at least ``1 / share_denominator`` of all lookups, including duplicates."""
    lookups_df = listings.filter("cve_id != ''")
    total_lookups = lookups_df.selectExpr("count(*)").scalar()
    counts_df = aggregate(lookups_df, "cve_id", n_lookups="count(*)").withColumn(
        "n_total", total_lookups
    )
    return counts_df.filter(f"n_lookups * {share_denominator} >= n_total")
