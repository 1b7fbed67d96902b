-- uses: enriched_catalogue
-- The enriched catalogue under each of nine probability thresholds.
SELECT * REPLACE (coalesce(EPSS >= threshold_pct / 100, false)::INT AS EPSS_Above_Threshold)
FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM enriched_catalogue)
