-- uses: feed_mentions
SELECT
    CVE_ID,
    bool_or(feed = 'exploitdb')::INT AS ExploitDB,
    bool_or(feed = 'metasploit')::INT AS Metasploit_Module,
    bool_or(feed = 'github_poc')::INT AS POC_In_Github,
    bool_or(feed = 'project_zero')::INT AS Google_Project_Zero,
    bool_or(feed = 'nuclei')::INT AS Nuclei,
    bool_or(feed = 'vulncheck')::INT AS Vulncheck_KEV,
    count(*)::INT AS n_feeds
FROM feed_mentions
GROUP BY CVE_ID
