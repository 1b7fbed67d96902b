-- uses: scores(submissions)
SELECT
    row_id, cve_id, maturity_level, exploit_maturity, temporal_vector,
    base_score, base_severity, temporal_score, temporal_severity
FROM scores_of_submissions
WHERE policy = 'rules'
