-- uses: scores(submissions)
SELECT
    by_count.temporal_severity AS count_severity,
    by_rules.temporal_severity AS rules_severity,
    count(*) AS n_cves,
    count(*) FILTER (by_rules.temporal_score > by_count.temporal_score) AS n_rules_higher,
    count(*) FILTER (by_rules.temporal_score < by_count.temporal_score) AS n_rules_lower
FROM scores_of_submissions AS by_count JOIN scores_of_submissions AS by_rules USING (row_id, is_first, verdict)
WHERE by_count.policy = 'count' AND by_rules.policy = 'rules' AND is_first AND verdict = 'valid'
GROUP BY ALL
