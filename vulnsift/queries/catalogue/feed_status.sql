-- uses: feed_holdings, nvd_daily_refresh, mitre_by_cve
WITH ids AS (
    FROM feed_holdings
    UNION ALL SELECT 'nvd', NVD_CVE_ID, {run_date} FROM nvd_daily_refresh
    UNION ALL SELECT 'mitre', Mitre_CVE_ID, {run_date} FROM mitre_by_cve
), feeds AS (
    SELECT unnest([
        'nvd', 'mitre', 'kev', 'epss', 'exploitdb', 'metasploit', 'nuclei', 'github_poc', 'project_zero', 'vulncheck'
    ]) AS feed
)
SELECT
    feed,
    count(CVE_ID) AS n_cves,
    data_date,
    data_date IS NOT DISTINCT FROM {run_date} AS up_to_date,
    count(CVE_ID) > 0 AS accepted
FROM feeds LEFT JOIN ids USING (feed)
GROUP BY feed, data_date
