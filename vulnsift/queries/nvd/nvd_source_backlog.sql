-- uses: nvd_judged_entries
WITH newest AS (
    SELECT
        *,
        vuln_status IN ('Received', 'Awaiting Analysis', 'Undergoing Analysis') AS is_pending,
        {run_date} - try_cast(regexp_extract(published, '^\d{4}-\d\d-\d\d') AS DATE) AS age
    FROM nvd_judged_entries
    WHERE cve_id != ''
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY run_date DESC, entry_id DESC) = 1
)
SELECT
    coalesce(source_identifier, '') AS source_identifier,
    count(*) AS n_cves,
    count(*) FILTER (is_pending) AS n_pending,
    count(*) FILTER (outcome = 'unscored') AS n_unscored,
    median(age::DOUBLE) FILTER (is_pending) AS median_pending_days
FROM newest
GROUP BY 1
