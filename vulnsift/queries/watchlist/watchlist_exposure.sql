-- uses: daily_rescore_run
SELECT
    team_id,
    count(DISTINCT watch_id) AS n_listings,
    count(DISTINCT cve_id) FILTER (cve_id != '') AS n_cves,
    count(DISTINCT cve_id) FILTER (cve_id != '' AND base_score IS NULL) AS n_unscored,
    count(DISTINCT cve_id) FILTER (base_severity IN ('HIGH', 'CRITICAL')) AS n_urgent_base,
    count(DISTINCT cve_id) FILTER (temporal_severity IN ('HIGH', 'CRITICAL')) AS n_urgent_temporal,
    count(DISTINCT asset_id) FILTER (base_severity IN ('HIGH', 'CRITICAL')) AS n_assets_base,
    count(DISTINCT asset_id) FILTER (temporal_severity IN ('HIGH', 'CRITICAL')) AS n_assets_temporal
FROM watchlist LEFT JOIN daily_rescore_run USING (cve_id)
GROUP BY team_id
