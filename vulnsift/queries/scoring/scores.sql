-- uses: temporal_metrics, cvss_scores(vectors_in_use)
-- The table "given", re-scored.
SELECT
    inputs.*,
    base.family,
    base.verdict,
    base.base_score,
    base.base_severity,
    temporal.temporal_score,
    temporal.temporal_severity
FROM temporal_metrics AS inputs
LEFT JOIN cvss_scores_of_vectors_in_use AS base
    ON base.vector IS NOT DISTINCT FROM cvss_vector_used AND base.version IS NOT DISTINCT FROM cvss_version_used
LEFT JOIN cvss_scores_of_vectors_in_use AS temporal
    ON temporal.vector = temporal_vector AND temporal.version = cvss_version_used
