-- uses: epss_daily_scores
SELECT
    CVE_ID,
    min(score_date) FILTER (EPSS_Above_Threshold) AS first_alert_date,
    (count(*) FILTER (EPSS_Above_Threshold))::INT AS n_days_above,
    max(score_date) AS latest_date,
    arg_max(EPSS, score_date) AS latest_epss,
    arg_max(EPSS_Above_Threshold, score_date) AS still_above
FROM epss_daily_scores
WHERE EPSS IS NOT NULL
GROUP BY CVE_ID
HAVING bool_or(EPSS_Above_Threshold)
