-- uses: metasploit_modules
SELECT CVE_ID, 1 AS Metasploit_Module, count(*) AS n_mentions
FROM (SELECT unnest(ids) AS CVE_ID FROM metasploit_modules)
GROUP BY CVE_ID
