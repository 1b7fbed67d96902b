-- uses: scores(submissions)
WITH counted AS (
    FROM scores_of_submissions WHERE policy = 'count' AND is_first
)
SELECT
    severity,
    (SELECT count(*) FROM counted WHERE coalesce(base_severity, 'UNSCORED') = severity) AS n_base,
    (SELECT count(*) FROM counted WHERE coalesce(temporal_severity, 'UNSCORED') = severity) AS n_temporal
FROM (SELECT unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'NONE', 'UNSCORED']) AS severity)
