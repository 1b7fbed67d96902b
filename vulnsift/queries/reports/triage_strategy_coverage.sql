-- uses: scores(blinded_catalogue)
WITH picks AS (
    SELECT
        is_exploited,
        unnest(['base_severity', 'temporal_severity', 'probability', 'temporal_severity_or_probability']) AS strategy,
        unnest([base_score >= 7, temporal_score >= 7, EPSS >= 0.4, temporal_score >= 7 OR EPSS >= 0.4]) AS is_picked
    FROM scores_of_blinded_catalogue
    WHERE verdict = 'valid'
)
SELECT
    strategy,
    count(*) FILTER (is_picked) AS n_picked,
    count(*) FILTER (is_picked AND is_exploited) AS n_caught,
    count(*) FILTER (is_exploited) AS n_exploited,
    n_caught / nullif(n_exploited, 0) AS coverage,
    n_caught / nullif(n_picked, 0) AS efficiency
FROM picks
GROUP BY strategy
