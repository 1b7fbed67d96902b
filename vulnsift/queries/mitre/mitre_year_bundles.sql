-- uses: mitre_decoded_files
SELECT
    split_part(file_path, '/', 1) AS bundle,
    count(*) FILTER (file_status = 'valid') AS n_bundled,
    count(*) FILTER (file_status != 'valid') AS n_skipped,
    count(DISTINCT cve_id) AS n_cves
FROM mitre_decoded_files
WHERE contains(file_path, '/')
GROUP BY ALL
