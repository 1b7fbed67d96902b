-- uses: daily_rescore_run
SELECT DISTINCT watch_id, team_id, asset_id, watchlist.cve_id, temporal_score, temporal_severity, KEV
FROM watchlist JOIN daily_rescore_run USING (cve_id)
WHERE temporal_severity IN ('HIGH', 'CRITICAL')
