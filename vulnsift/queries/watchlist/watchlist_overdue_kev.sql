-- uses: kev_editions, kev_load
WITH deadlines AS (
    SELECT CVE_ID, try_cast(regexp_extract(due_date, '^\d{4}-\d\d-\d\d') AS DATE) AS due_date
    FROM kev_load JOIN kev_editions USING (CVE_ID, data_date)
)
SELECT
    team_id,
    watchlist.cve_id,
    due_date,
    ({run_date} - due_date)::INT AS days_overdue,
    count(DISTINCT asset_id) AS n_assets
FROM watchlist JOIN deadlines USING (cve_id)
WHERE due_date < {run_date}
GROUP BY ALL
