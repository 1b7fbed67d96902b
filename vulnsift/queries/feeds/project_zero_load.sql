SELECT regexp_extract(tree_path, 'CVE-\d{4}-\d*') AS CVE_ID, 1 AS Google_Project_Zero, count(*) AS n_mentions
FROM project_zero_tree
WHERE CVE_ID != ''
GROUP BY CVE_ID
