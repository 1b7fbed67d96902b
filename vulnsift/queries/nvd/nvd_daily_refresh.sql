-- uses: nvd_snapshots
SELECT NVD_CVE_ID, * EXCLUDE (NVD_CVE_ID, snapshot_date, run_date, in_window, cwes)
FROM nvd_snapshots
WHERE snapshot_date = (SELECT max(run_date) FROM nvd_entries WHERE run_date <= {run_date})
