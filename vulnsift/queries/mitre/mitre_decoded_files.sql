-- Every JSON file with its status, and its record and id if it has them.
WITH texts AS (
    SELECT file_path, octet_length(content) AS byte_size, try(decode(content)) AS text
    FROM mitre_files
    WHERE ends_with(file_path, '.json')
), parsed AS (
    SELECT *, try_cast(text AS JSON) AS record FROM texts
)
SELECT
    file_path,
    CASE WHEN text IS NULL THEN 'bad_utf8' WHEN record IS NULL THEN 'bad_json' ELSE 'valid' END AS file_status,
    byte_size,
    record,
    if(json_type(record, '$.cveMetadata.cveId') = 'VARCHAR', nullif(record ->> '$.cveMetadata.cveId', ''), NULL)
        AS cve_id
FROM parsed
