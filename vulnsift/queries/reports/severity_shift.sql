-- uses: severity_counts
SELECT
    severity,
    coalesce(max(n_cves) FILTER (kind = 'base'), 0) AS n_base,
    coalesce(max(n_cves) FILTER (kind = 'temporal'), 0) AS n_temporal,
    100 * (n_temporal - n_base) / nullif(n_base, 0) AS pct_change
FROM (SELECT unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'NONE']) AS severity)
LEFT JOIN severity_counts USING (severity)
GROUP BY severity
