-- uses: nvd_judged_entries
SELECT entry_id, run_date, cve_id, modified_date FROM nvd_judged_entries WHERE in_window
