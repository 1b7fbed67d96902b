-- uses: epss_daily_scores
WITH rises AS (
    SELECT
        later.score_date,
        later.CVE_ID,
        earlier.EPSS AS old_epss,
        later.EPSS AS new_epss,
        round(later.EPSS - earlier.EPSS, 5) AS rise,
        later.EPSS_Above_Threshold AND NOT earlier.EPSS_Above_Threshold AS crossed
    FROM epss_daily_scores AS later
    JOIN epss_daily_scores AS earlier ON earlier.CVE_ID = later.CVE_ID AND earlier.file_no = later.file_no - 1
)
SELECT
    score_date,
    (row_number() OVER (PARTITION BY score_date ORDER BY rise DESC, CVE_ID))::INT AS place,
    * EXCLUDE (score_date)
FROM rises
WHERE rise > 0
QUALIFY place <= 20
