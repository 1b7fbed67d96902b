-- Each entry once, with its chosen metric, its outcome and its dates.
WITH once AS (
    SELECT DISTINCT ON (entry_id) * FROM nvd_entries
), lists AS (
    SELECT entry_id, 1 AS preference, 'cvssMetricV40' AS metric_key, metrics.cvssMetricV40 AS items FROM once
    UNION ALL SELECT entry_id, 2, 'cvssMetricV4', metrics.cvssMetricV4 FROM once
    UNION ALL SELECT entry_id, 3, 'cvssMetricV31', metrics.cvssMetricV31 FROM once
    UNION ALL SELECT entry_id, 4, 'cvssMetricV30', metrics.cvssMetricV30 FROM once
    UNION ALL SELECT entry_id, 5, 'cvssMetricV2', metrics.cvssMetricV2 FROM once
), offered AS (
    SELECT entry_id, preference, metric_key, unnest(items) AS metric, generate_subscripts(items, 1) AS nth FROM lists
), chosen AS (
    SELECT entry_id, metric_key, metric
    FROM offered
    WHERE metric.type IN ('Primary', 'Secondary') AND ({policy}, metric_key) != ('legacy', 'cvssMetricV40')
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY preference, metric.type, nth) = 1
)
SELECT
    *,
    CASE
        WHEN coalesce(cve_id, '') = '' THEN 'no_id'
        WHEN upper(vuln_status) = 'REJECTED' THEN 'rejected'
        WHEN metric_key IS NULL THEN 'unscored'
        ELSE 'usable'
    END AS outcome,
    coalesce(list_contains([upper(tag) FOR tag IN flatten([r.tags FOR r IN refs])], 'PATCH'), false) AS has_patch,
    try_cast(regexp_extract(last_modified, '^\d{4}-\d\d-\d\d') AS DATE) AS modified_date,
    coalesce(run_date - modified_date BETWEEN 0 AND 3, false) AS in_window
FROM once LEFT JOIN chosen USING (entry_id)
