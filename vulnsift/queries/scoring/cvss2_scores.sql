-- uses: cvss_scores(published_vectors)
SELECT vector AS vector_string, n_uses, base_score, base_severity, temporal_score, temporal_severity
FROM published_vectors JOIN cvss_scores_of_published_vectors USING (vector, version)
WHERE family = 2 AND verdict = 'valid'
