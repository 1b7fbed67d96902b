-- uses: epss_files
-- The first line of each CVE in each file.
SELECT
    cve AS CVE_ID,
    if(isnan(lines.epss), NULL, lines.epss) AS EPSS,
    CASE WHEN isfinite(percentile)
        THEN round(percentile::VARCHAR::DECIMAL(34, 20) * 100, 2)::VARCHAR || '%'
    END AS EPSS_Percentile,
    coalesce(lines.epss >= 0.4::DOUBLE AND NOT isnan(lines.epss), false) AS EPSS_Above_Threshold,
    score_date,
    file_no
FROM epss_scores AS lines JOIN epss_files USING (file_name)
WHERE cve != ''
QUALIFY row_number() OVER (PARTITION BY score_date, cve ORDER BY line_id) = 1
