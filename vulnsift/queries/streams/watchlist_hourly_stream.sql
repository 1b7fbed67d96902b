-- uses: kev_load
SELECT
    date_trunc('hour', listed_at) AS hour_start,
    cve_id,
    count(DISTINCT watch_id) AS n_listings,
    count(DISTINCT team_id) AS n_teams
FROM watchlist
WHERE listed_at IS NOT NULL AND cve_id IN (SELECT kev_load.CVE_ID FROM kev_load)
GROUP BY ALL
