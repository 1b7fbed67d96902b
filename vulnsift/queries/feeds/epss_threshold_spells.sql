-- uses: epss_files, epss_daily_scores
WITH high AS (
    SELECT *, lag(file_no) OVER (PARTITION BY CVE_ID ORDER BY file_no) IS DISTINCT FROM file_no - 1 AS is_start
    FROM epss_daily_scores
    WHERE EPSS_Above_Threshold
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY CVE_ID ORDER BY file_no) AS spell FROM high
)
SELECT
    CVE_ID,
    min(score_date) AS first_date,
    max(score_date) AS last_date,
    count(*)::INT AS n_files,
    max(EPSS) AS peak_epss,
    max(file_no) = (SELECT count(*) FROM epss_files) AS ongoing
FROM numbered
GROUP BY CVE_ID, spell
