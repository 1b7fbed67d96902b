-- uses: cvss_verdicts(published_vectors)
-- Each valid v4 vector at the three threat levels.
SELECT vector_string, n_uses, threat, regexp_replace(vector_string, '/E:.', '') || '/E:' || threat AS vector, version
FROM (
    SELECT vector AS vector_string, version, n_uses, unnest(['A', 'P', 'U']) AS threat
    FROM published_vectors JOIN cvss_verdicts_of_published_vectors USING (vector, version)
    WHERE family = 4 AND verdict = 'valid'
)
