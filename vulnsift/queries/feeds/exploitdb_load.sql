SELECT regexp_extract(codes, 'CVE-\d{4}-\d{4,7}') AS CVE_ID, 1 AS ExploitDB, count(DISTINCT codes) AS n_mentions
FROM exploitdb_rows
WHERE CVE_ID != ''
GROUP BY CVE_ID
