-- uses: temporal_metrics
-- The base and temporal vectors of the table "given".
SELECT unnest([cvss_vector_used, temporal_vector]) AS vector, cvss_version_used AS version FROM temporal_metrics
