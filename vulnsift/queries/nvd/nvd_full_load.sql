-- uses: nvd_flat_entries
SELECT * EXCLUDE (run_date, in_window, cwes) FROM nvd_flat_entries WHERE run_date = date_trunc('month', {run_date})
