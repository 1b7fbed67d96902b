-- uses: nvd_flat_entries, nvd_runs
-- The snapshot of every run.
SELECT snapshot_date, entries.*
FROM nvd_runs
JOIN nvd_flat_entries AS entries ON run_date BETWEEN rebuilt_on AND snapshot_date
WHERE run_date = rebuilt_on OR in_window
QUALIFY row_number() OVER (PARTITION BY snapshot_date, NVD_CVE_ID ORDER BY run_date DESC, entry_id DESC) = 1
