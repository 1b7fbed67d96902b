-- uses: cvss_scores(threat_variants)
SELECT
    vector_string,
    n_uses,
    max(temporal_score) FILTER (threat = 'A') AS base_score,
    max(temporal_severity) FILTER (threat = 'A') AS base_severity,
    max(temporal_score) FILTER (threat = 'P') AS poc_score,
    max(temporal_score) FILTER (threat = 'U') AS unreported_score
FROM threat_variants JOIN cvss_scores_of_threat_variants USING (vector, version)
GROUP BY ALL
