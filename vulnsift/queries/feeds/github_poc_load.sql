SELECT
    regexp_extract(regexp_extract(content, '(?is)#### Github[[:space:]]*-(.*)', 1), 'CVE-\d{4}-\d+') AS CVE_ID,
    1 AS POC_In_Github,
    count(*) AS n_mentions
FROM github_notes
WHERE CVE_ID != ''
    AND regexp_full_match(string_split(file_path, '/')[-2], '\d{4}')
    AND string_split(file_path, '/')[-1] = CVE_ID || '.md'
    AND NOT contains(content, 'No PoCs found on GitHub currently.')
GROUP BY CVE_ID
