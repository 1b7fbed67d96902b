-- uses: mitre_records
WITH entries AS (
    SELECT file_path, unnest(json_keys(cvss)) AS name, unnest(json_extract_string(cvss, '$.*')) AS content
    FROM mitre_records
), filled AS (
    SELECT
        split_part(file_path, '/', 1) AS bundle,
        if(starts_with(name, 'Mitre_'), name, 'Mitre_' || name) AS column_name,
        count(DISTINCT file_path) AS n_filled
    FROM entries
    WHERE content IS NOT NULL
    GROUP BY ALL
), bundles AS (
    SELECT split_part(file_path, '/', 1) AS bundle, count(*) AS n_rows FROM mitre_records GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT column_name) FROM filled)) AS column_name FROM bundles
)
SELECT bundle, column_name, n_rows, coalesce(n_filled, 0) AS n_filled
FROM grid LEFT JOIN filled USING (bundle, column_name)
