-- uses: daily_rescore_run, nvd_affected_products
SELECT *, rank() OVER (ORDER BY n_urgent DESC, n_kev DESC) AS place
FROM (
    SELECT
        vendor,
        product,
        count(*) AS n_cves,
        count(*) FILTER (temporal_severity IN ('HIGH', 'CRITICAL')) AS n_urgent,
        count(*) FILTER (KEV = 1) AS n_kev,
        max(temporal_score) AS max_temporal_score
    FROM nvd_affected_products JOIN daily_rescore_run USING (CVE_ID)
    GROUP BY ALL
)
