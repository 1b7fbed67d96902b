-- uses: daily_rescore_run
SELECT
    team_id,
    (row_number() OVER (PARTITION BY team_id ORDER BY temporal_score DESC, EPSS DESC NULLS LAST, CVE_ID))::INT AS place,
    report.CVE_ID,
    base_score,
    temporal_score,
    temporal_severity,
    EPSS,
    n_assets
FROM daily_rescore_run AS report
JOIN (SELECT team_id, cve_id, count(DISTINCT asset_id) AS n_assets FROM watchlist GROUP BY ALL) USING (CVE_ID)
WHERE temporal_score IS NOT NULL
QUALIFY place <= 20
