-- uses: scores(swept_catalogue)
SELECT
    swept.threshold_pct,
    count(*) FILTER (swept.EPSS_Above_Threshold = 1) AS n_flagged,
    count(*) FILTER (swept.EPSS_Above_Threshold = 1 AND swept.KEV = 1) AS n_flagged_kev,
    count(*) FILTER (swept.temporal_severity = 'CRITICAL') AS n_critical,
    count(*) FILTER (swept.temporal_severity = 'HIGH') AS n_high,
    count(*) FILTER (swept.temporal_score != usual.temporal_score) AS n_score_changed
FROM scores_of_swept_catalogue AS swept JOIN scores_of_swept_catalogue AS usual USING (CVE_ID)
WHERE usual.threshold_pct = 40
GROUP BY ALL
