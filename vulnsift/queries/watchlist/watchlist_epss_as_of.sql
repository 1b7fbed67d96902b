-- uses: epss_files, epss_daily_scores
WITH dated AS (
    SELECT DISTINCT
        watch_id,
        cve_id,
        (SELECT max(score_date) FROM epss_files WHERE listed_at::DATE - score_date IN (0, 1)) AS data_date
    FROM watchlist
)
SELECT dated.*, EPSS
FROM dated LEFT JOIN epss_daily_scores AS scores ON scores.CVE_ID = dated.cve_id AND score_date = data_date
