-- uses: nvd_daily_refresh, cvss_scores(nvd_vectors)
WITH gaps AS (
    SELECT
        NVD_Source_Identifier,
        CASE WHEN NVD_baseScore BETWEEN 0 AND 10
            THEN (round(NVD_baseScore::VARCHAR::DECIMAL(30, 20), 1) * 10)::INT - base_tenths
        END AS gap
    FROM nvd_daily_refresh
    LEFT JOIN nvd_vectors USING (NVD_vectorString, NVD_version)
    LEFT JOIN cvss_scores_of_nvd_vectors USING (vector, version)
)
SELECT
    NVD_Source_Identifier,
    count(*) AS n_cves,
    count(gap) AS n_comparable,
    count(*) FILTER (gap > 0) AS n_overstated,
    count(*) FILTER (gap < 0) AS n_understated,
    max(abs(gap))::INT AS max_gap_tenths
FROM gaps
GROUP BY ALL
