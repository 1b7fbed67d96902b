-- uses: submissions
-- Each CVE as given, and once with each signal switched off.
SELECT * REPLACE (
    if(signal_name = 'kev', 0, kev) AS kev,
    if(signal_name = 'ransomware_affiliation', 0, ransomware_affiliation) AS ransomware_affiliation,
    if(signal_name = 'epss_above_threshold', false, epss_above_threshold) AS epss_above_threshold,
    if(signal_name = 'exploitdb', 0, exploitdb) AS exploitdb,
    if(signal_name = 'metasploit_module', 0, metasploit_module) AS metasploit_module,
    if(signal_name = 'poc_in_github', 0, poc_in_github) AS poc_in_github,
    if(signal_name = 'google_project_zero', 0, google_project_zero) AS google_project_zero,
    if(signal_name = 'nuclei', 0, nuclei) AS nuclei,
    if(signal_name = 'vulncheck_kev', 0, vulncheck_kev) AS vulncheck_kev,
    if(signal_name = 'mitre_packetstorm', false, mitre_packetstorm) AS mitre_packetstorm
)
FROM (
    SELECT *, unnest([
        'none', 'kev', 'ransomware_affiliation', 'epss_above_threshold', 'exploitdb', 'metasploit_module',
        'poc_in_github', 'google_project_zero', 'nuclei', 'vulncheck_kev', 'mitre_packetstorm'
    ]) AS signal_name
    FROM submissions
    WHERE policy = 'count' AND is_first
)
