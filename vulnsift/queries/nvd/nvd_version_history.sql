-- uses: nvd_judged_entries
WITH daily AS (
    SELECT cve_id, run_date, vuln_status, metric.cvssData.vectorString AS vector_string, has_patch
    FROM nvd_judged_entries
    WHERE cve_id != ''
    QUALIFY row_number() OVER (PARTITION BY cve_id, run_date ORDER BY entry_id DESC) = 1
), starts AS (
    SELECT *
    FROM daily
    WINDOW in_order AS (PARTITION BY cve_id ORDER BY run_date)
    QUALIFY vuln_status IS DISTINCT FROM lag(vuln_status) OVER in_order
        OR vector_string IS DISTINCT FROM lag(vector_string) OVER in_order
        OR has_patch IS DISTINCT FROM lag(has_patch) OVER in_order
)
SELECT
    cve_id,
    (row_number() OVER onward)::INT AS version_no,
    run_date AS valid_from,
    lead(run_date) OVER onward AS valid_to,
    vuln_status,
    vector_string,
    has_patch
FROM starts
WINDOW onward AS (PARTITION BY cve_id ORDER BY run_date)
