-- uses: mitre_records
WITH RECURSIVE records AS (
    SELECT
        cve_id AS id,
        coalesce((meta ->> 'state') = 'REJECTED', false) AS is_rejected,
        CASE WHEN is_rejected AND json_type(cna, '$.replacedBy[0]') = 'VARCHAR'
            THEN nullif(cna ->> '$.replacedBy[0]', '')
        END AS successor
    FROM mitre_records
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY file_path) = 1
), walks AS (
    SELECT id AS origin, [id] AS visited FROM records WHERE is_rejected
    UNION ALL
    SELECT origin, list_append(visited, successor)
    FROM walks JOIN records ON id = visited[-1]
    WHERE NOT list_contains(visited, successor)
), longest AS (
    SELECT origin, arg_max(visited, len(visited)) AS visited FROM walks GROUP BY ALL
)
SELECT
    origin AS CVE_ID,
    CASE
        WHEN successor IS NOT NULL THEN 'cycle'
        WHEN id IS NULL THEN 'unknown'
        WHEN is_rejected THEN 'dead_end'
        ELSE 'live'
    END AS outcome,
    if(successor IS NULL, visited[-1], NULL) AS final_id,
    if(successor IS NULL, len(visited) - 1, NULL)::INT AS n_hops
FROM longest LEFT JOIN records ON id = visited[-1]
