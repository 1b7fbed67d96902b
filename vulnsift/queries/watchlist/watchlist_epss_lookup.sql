-- uses: epss_load
SELECT DISTINCT watch_id, team_id, watchlist.cve_id, EPSS FROM watchlist LEFT JOIN epss_load USING (cve_id)
