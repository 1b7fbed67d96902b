-- uses: nvd_snapshots, nvd_runs
WITH sizes AS (
    SELECT
        runs.snapshot_date,
        run_kind,
        previous_date,
        count(later.entry_id) AS n_cves,
        count(earlier.entry_id) AS n_kept,
        count(*) FILTER (earlier.entry_id != later.entry_id) AS n_replaced
    FROM nvd_runs AS runs
    LEFT JOIN nvd_snapshots AS later ON later.snapshot_date = runs.snapshot_date
    LEFT JOIN nvd_snapshots AS earlier
        ON earlier.snapshot_date = previous_date AND earlier.NVD_CVE_ID = later.NVD_CVE_ID
    GROUP BY ALL
)
SELECT
    snapshot_date,
    run_kind,
    previous_date,
    n_cves,
    n_cves - n_kept AS n_added,
    n_replaced,
    lag(n_cves, 1, 0) OVER (ORDER BY snapshot_date) - n_kept AS n_dropped
FROM sizes
