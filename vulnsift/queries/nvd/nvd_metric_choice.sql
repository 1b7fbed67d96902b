-- uses: nvd_judged_entries
SELECT
    entry_id,
    cve_id,
    outcome,
    metric_key,
    metric.type AS metric_type,
    metric.cvssData.version AS cvss_version,
    metric.cvssData.vectorString AS vector_string
FROM nvd_judged_entries
