-- uses: epss_files, epss_daily_scores
SELECT CVE_ID, EPSS, EPSS_Percentile, EPSS_Above_Threshold, score_date AS data_date
FROM epss_daily_scores
WHERE score_date = (SELECT max(score_date) FROM epss_files WHERE {run_date} - score_date IN (0, 1))
