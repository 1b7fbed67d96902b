-- uses: scores(submissions)
SELECT
    coalesce(earlier.temporal_severity, 'UNSCORED') AS legacy_severity,
    coalesce(later.temporal_severity, 'UNSCORED') AS current_severity,
    count(*) AS n_cves,
    count(*) FILTER (later.temporal_score > earlier.temporal_score) AS n_raised,
    count(*) FILTER (later.temporal_score < earlier.temporal_score) AS n_lowered
FROM scores_of_submissions AS earlier JOIN scores_of_submissions AS later USING (row_id, is_first)
WHERE earlier.policy = 'legacy' AND later.policy = 'count' AND is_first
GROUP BY ALL
