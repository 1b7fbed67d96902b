-- uses: daily_rescore_run
SELECT
    kind,
    severity,
    count(*) AS n_cves,
    (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, severity))::INT AS place
FROM (
    SELECT 'base' AS kind, coalesce(base_severity, 'UNSCORED') AS severity FROM daily_rescore_run
    UNION ALL
    SELECT 'temporal', coalesce(temporal_severity, 'UNSCORED') FROM daily_rescore_run
)
GROUP BY kind, severity
