-- uses: exploitdb_load, metasploit_load, github_poc_load, project_zero_load, nuclei_load, vulncheck_load
-- The ids of each of the six mention feeds.
SELECT 'exploitdb' AS feed, CVE_ID FROM exploitdb_load
UNION ALL SELECT 'metasploit', CVE_ID FROM metasploit_load
UNION ALL SELECT 'github_poc', CVE_ID FROM github_poc_load
UNION ALL SELECT 'project_zero', CVE_ID FROM project_zero_load
UNION ALL SELECT 'nuclei', CVE_ID FROM nuclei_load
UNION ALL SELECT 'vulncheck', CVE_ID FROM vulncheck_load
