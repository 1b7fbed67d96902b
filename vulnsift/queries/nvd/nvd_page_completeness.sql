WITH pages AS (
    SELECT
        run_date,
        fetch_id,
        start_index,
        count(DISTINCT entry_id) AS n_entries,
        first(total_results ORDER BY entry_id) AS announced
    FROM nvd_entries
    GROUP BY ALL
)
SELECT
    * EXCLUDE (announced),
    (sum(n_entries) OVER in_order)::BIGINT AS n_received,
    first_value(announced) OVER in_order AS n_announced,
    100 * n_received::DOUBLE / nullif(n_announced, 0) AS pct_done,
    start_index - lag(start_index + n_entries, 1, 0) OVER in_order AS gap_before,
    coalesce(sum(n_entries) OVER (PARTITION BY run_date, fetch_id) >= n_announced, false) AS fetch_complete
FROM pages
WINDOW in_order AS (PARTITION BY run_date, fetch_id ORDER BY start_index)
