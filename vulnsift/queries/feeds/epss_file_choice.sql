-- uses: epss_files, epss_daily_scores
WITH runs AS (
    SELECT
        {run_date} - day::INT AS run_date,
        (SELECT max(score_date) FROM epss_files WHERE {run_date} - day::INT - score_date IN (0, 1)) AS data_date
    FROM range(14) AS days(day)
)
SELECT
    run_date,
    CASE run_date - data_date WHEN 0 THEN 'current' WHEN 1 THEN 'fallback' ELSE 'missing' END AS choice,
    data_date,
    count(CVE_ID) AS n_cves,
    count(*) FILTER (EPSS_Above_Threshold) AS n_above
FROM runs LEFT JOIN epss_daily_scores ON score_date = data_date
GROUP BY ALL
