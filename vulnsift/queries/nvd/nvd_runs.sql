-- Each run, its kind, and the rebuild that its snapshot goes back to.
WITH days AS (
    SELECT run_date AS snapshot_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM nvd_entries
    GROUP BY run_date
), kinds AS (
    SELECT *, if(day(snapshot_date) > 1 AND previous_date = snapshot_date - 1, 'update', 'rebuild') AS run_kind
    FROM days
)
SELECT *, max(snapshot_date) FILTER (run_kind = 'rebuild') OVER (ORDER BY snapshot_date) AS rebuilt_on
FROM kinds
