from datetime import datetime

from tests.builders import (
    RUN_DATE,
    column_by_key,
    cve,
    epss_line,
    create_table_df,
    kev_entry,
    march,
)
from tests.support import assert_same_rows
from vulnsift.operators import kev, watchlist

HOT = {cve(1): 4, None: 2}
REPORT = """CVE_ID STRING, CVE_TrueUp_Missing STRING, EPSS DOUBLE,
    base_score DOUBLE, base_severity STRING, temporal_score DOUBLE, temporal_severity STRING"""


def create_listings_df(spark, *rows: dict):
    """Create a watchlist DataFrame for one team, with every listing duplicated."""
    return create_table_df(
        spark,
        "watchlist",
        [dict(row, watch_id=watch_id, team_id=1) for watch_id, row in enumerate(rows)]
        * 2,
    )


def create_report_df(spark):
    rows = [
        (cve(1), "", None, 9.8, "CRITICAL", 8.5, "HIGH"),
        (cve(2), "", 0.1, 9.8, "CRITICAL", 8.5, "HIGH"),
        (cve(3), "NVD", 0.9, 7.5, "HIGH", 6.5, "MEDIUM"),
        (cve(4), None, 0.9, None, None, None, None),
    ]
    return spark.createDataFrame(rows, REPORT)


def test_filter_to_watchlist_returns_each_matching_row_once(spark):
    listings_df = create_listings_df(
        spark, {"cve_id": cve(1)}, {"cve_id": cve(1)}, {"cve_id": cve(2).lower()}, {}
    )
    assert column_by_key(
        watchlist.filter_to_watchlist(listings_df, create_report_df(spark)),
        "CVE_ID",
        "temporal_score",
    ) == {cve(1): 8.5}


def test_listing_uses_epss_file_from_same_or_previous_day(spark):
    epss_df = create_table_df(
        spark,
        "epss_scores",
        [epss_line(1, cve(1), 0.2, march(2)), epss_line(2, cve(2), 0.5, march(5))],
    )
    timestamps = [*(datetime(2025, 3, day, 23, 59) for day in range(1, 6)), None]
    listings_df = create_listings_df(
        spark, *({"cve_id": cve(1), "listed_at": timestamp} for timestamp in timestamps)
    )
    result = (
        watchlist.with_probability_as_listed(listings_df, epss_df, HOT)
        .orderBy("watch_id")
        .collect()
    )
    no_match = (None, None)
    assert [row[2:] for row in result] == [
        no_match,
        (march(2), 0.2),
        (march(2), 0.2),
        no_match,
        (march(5), None),
        no_match,
    ]


def test_priorities_are_ranked_by_score_then_probability(spark):
    listings_df = create_listings_df(
        spark,
        *({"cve_id": cve(n)} for n in range(1, 6)),
        {"cve_id": cve(1), "asset_id": 7},
    )
    top_df = watchlist.priorities(listings_df, create_report_df(spark), HOT, count=2)
    assert_same_rows(
        top_df.select("place", "CVE_ID", "n_assets").collect(),
        [(1, cve(2), 0), (2, cve(1), 1)],
    )


def test_asset_is_urgent_if_any_of_its_cves_is_urgent(spark):
    pairs = [
        (cve(1), 7),
        (cve(3), 7),
        (cve(3), 8),
        (cve(4), 9),
        ("unknown", 9),
        ("", 9),
    ]
    listings_df = create_listings_df(
        spark, *({"cve_id": cve_id, "asset_id": asset_id} for cve_id, asset_id in pairs)
    )
    (team,) = watchlist.exposure(listings_df, create_report_df(spark), HOT).collect()
    assert (team.n_listings, team.n_cves, team.n_unscored) == (6, 4, 2)
    assert (
        team.n_urgent_base,
        team.n_urgent_temporal,
        team.n_assets_base,
        team.n_assets_temporal,
    ) == (2, 1, 2, 1)


def test_cve_is_overdue_from_the_day_after_its_due_date(spark):
    due_dates = {1: "2025-03-06", 2: "2025-03-07", 3: "soon"}
    entries = [
        kev_entry(n, cve(n)) | {"due_date": due_date}
        for n, due_date in due_dates.items()
    ]
    overdue_df = kev.find_overdue_cves(
        kev.get_current_edition(
            create_table_df(spark, "kev_entries", entries), RUN_DATE
        ),
        RUN_DATE,
    )
    listings_df = create_listings_df(
        spark, *({"cve_id": cve(n), "asset_id": 7} for n in (1, 2, 3))
    )
    assert_same_rows(
        watchlist.overdue(listings_df, overdue_df, HOT).collect(),
        [(1, cve(1), march(6), 1, 1)],
    )


def test_suggests_only_id_corrections_that_match_a_catalogued_cve(spark):
    en_dash_id = cve(1).replace("-", "\N{EN DASH}")
    padded_id = f" {cve(3).lower()}\n"
    listings_df = create_listings_df(
        spark,
        *(
            {"cve_id": raw_id}
            for raw_id in (en_dash_id, padded_id, cve(2), cve(4).lower(), "", None)
        ),
    )
    corrections_df = watchlist.suggest_id_corrections(
        listings_df, create_report_df(spark)
    )
    assert column_by_key(corrections_df, "cve_id", "likely_id") == {
        en_dash_id: cve(1),
        padded_id: cve(3),
    }
