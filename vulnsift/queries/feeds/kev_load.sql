-- uses: kev_dated_entries, kev_editions
SELECT * EXCLUDE (date_added, due_date)
FROM kev_editions
WHERE data_date = (SELECT max(data_date) FROM kev_dated_entries WHERE data_date <= {run_date})
