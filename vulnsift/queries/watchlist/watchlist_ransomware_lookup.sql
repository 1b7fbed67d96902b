-- uses: kev_load
SELECT DISTINCT
    watch_id,
    team_id,
    watchlist.cve_id,
    KEV IS NOT NULL AS in_kev,
    coalesce(Ransomware_Affiliation, 0) AS Ransomware_Affiliation
FROM watchlist LEFT JOIN kev_load USING (cve_id)
