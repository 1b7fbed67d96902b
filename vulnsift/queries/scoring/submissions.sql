-- The rows handed in for scoring, once under each policy. Those that count for their CVE are marked.
SELECT *, unnest(['count', 'rules', 'legacy']) AS policy
FROM (SELECT *, cve_id != '' AND row_id = min(row_id) OVER (PARTITION BY cve_id) AS is_first FROM scoring_inputs)
