-- uses: nuclei_lines
SELECT entry ->> 'ID' AS CVE_ID, 1 AS Nuclei, count(*) AS n_mentions
FROM nuclei_lines
WHERE json_type(entry, '$.ID') = 'VARCHAR' AND CVE_ID != ''
GROUP BY CVE_ID
