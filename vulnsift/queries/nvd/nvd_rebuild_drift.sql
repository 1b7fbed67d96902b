-- uses: nvd_flat_entries, nvd_snapshots
WITH updated AS (
    SELECT *
    FROM (
        SELECT * EXCLUDE (snapshot_date)
        FROM nvd_snapshots
        WHERE snapshot_date = (SELECT max(run_date) FROM nvd_entries WHERE run_date < date_trunc('month', {run_date}))
        UNION ALL
        SELECT * FROM nvd_flat_entries WHERE run_date = date_trunc('month', {run_date}) AND in_window
    )
    QUALIFY row_number() OVER (PARTITION BY NVD_CVE_ID ORDER BY run_date DESC, entry_id DESC) = 1
), rebuilt AS (
    SELECT * FROM nvd_snapshots WHERE snapshot_date = date_trunc('month', {run_date})
)
SELECT
    NVD_CVE_ID AS CVE_ID,
    CASE WHEN r.entry_id IS NULL THEN 'lingering' WHEN u.entry_id IS NULL THEN 'missed' ELSE 'outdated' END AS drift,
    u.entry_id AS updated_entry_id,
    r.entry_id AS rebuilt_entry_id
FROM updated AS u FULL JOIN rebuilt AS r USING (NVD_CVE_ID)
WHERE u.NVD_Date_Updated IS DISTINCT FROM r.NVD_Date_Updated
    OR u.NVD_Vulnerability_Status IS DISTINCT FROM r.NVD_Vulnerability_Status
    OR u.NVD_vectorString IS DISTINCT FROM r.NVD_vectorString
    OR u.NVD_Patch IS DISTINCT FROM r.NVD_Patch
