-- uses: daily_rescore_run, nvd_daily_refresh, nvd_flat_entries
WITH kinds AS (
    SELECT DISTINCT NVD_CVE_ID AS CVE_ID, unnest(cwes) AS cwe
    FROM nvd_flat_entries
    WHERE entry_id IN (SELECT entry_id FROM nvd_daily_refresh)
)
SELECT
    cwe,
    count(*) AS n_cves,
    count(*) FILTER (Sum_of_Flagging_Sources > 0) AS n_flagged,
    count(*) FILTER (KEV = 1) AS n_kev,
    count(base_score) AS n_scored,
    avg(round(10 * base_score)) / 10 AS mean_base_score,
    avg(round(10 * temporal_score)) / 10 AS mean_temporal_score
FROM kinds JOIN daily_rescore_run USING (CVE_ID)
WHERE cwe != ''
GROUP BY cwe
