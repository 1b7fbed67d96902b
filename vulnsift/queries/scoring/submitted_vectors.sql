-- uses: temporal_vectors
-- The vector by which each submitted row is scored.
SELECT row_id, cvss_vector_used AS vector, cvss_version_used AS version FROM temporal_vectors
