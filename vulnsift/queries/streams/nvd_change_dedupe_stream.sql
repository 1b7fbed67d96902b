SELECT DISTINCT cve_id, coalesce(last_modified, '') AS last_modified, coalesce(vuln_status, '') AS vuln_status
FROM nvd_entries
WHERE cve_id != ''
