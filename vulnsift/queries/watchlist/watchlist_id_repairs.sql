-- uses: daily_rescore_run
WITH repaired AS (
    SELECT
        *,
        translate(
            regexp_replace(regexp_replace(cve_id, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '[\p{Pd}−]', '-', 'g'),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS likely_id
    FROM watchlist
)
SELECT
    repaired.cve_id,
    likely_id,
    temporal_severity,
    count(DISTINCT watch_id) AS n_listings,
    count(DISTINCT team_id) AS n_teams
FROM repaired JOIN daily_rescore_run AS report ON report.CVE_ID = likely_id
WHERE repaired.cve_id != likely_id AND CVE_TrueUp_Missing IS NOT NULL
GROUP BY ALL
