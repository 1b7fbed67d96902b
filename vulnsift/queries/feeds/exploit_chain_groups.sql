-- uses: metasploit_modules
WITH RECURSIVE spokes AS (
    SELECT DISTINCT unnest(ids) AS id, ids[1] AS hub
    FROM (
        SELECT regexp_extract_all(codes, 'CVE-\d{4}-\d{4,7}') AS ids FROM exploitdb_rows
        UNION ALL
        SELECT ids FROM metasploit_modules
    )
), links AS (
    SELECT id AS here, hub AS there FROM spokes UNION SELECT hub, id FROM spokes
), labels(id, group_id) USING KEY (id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(changed.group_id)
    FROM labels AS changed
    JOIN links ON here = changed.id
    JOIN recurring.labels AS known ON known.id = there
    WHERE changed.group_id < known.group_id
    GROUP BY there
)
SELECT id AS CVE_ID, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
