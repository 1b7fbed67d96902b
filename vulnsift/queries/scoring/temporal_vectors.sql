-- uses: temporal_metrics(submissions)
SELECT
    row_id, cvss_vector_used, cvss_version_used, cvss_report_confidence, cvss_has_reference,
    Sum_of_Flagging_Sources, exploit_maturity, temporal_vector
FROM temporal_metrics_of_submissions
WHERE policy = 'count'
