-- uses: scores(submissions)
SELECT
    family,
    base_severity,
    temporal_severity,
    count(*) AS n_cves,
    count(*) / sum(count(*)) OVER (PARTITION BY family, base_severity) AS share,
    avg(round(10 * (base_score - temporal_score))) / 10 AS mean_drop
FROM scores_of_submissions
WHERE policy = 'count' AND is_first AND verdict = 'valid'
GROUP BY family, base_severity, temporal_severity
