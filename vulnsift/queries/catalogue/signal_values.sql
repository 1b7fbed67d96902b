-- uses: catalogue_enrich
-- One row per id and signal.
SELECT
    CVE_ID,
    CVE_TrueUp_Missing,
    unnest(range(10)) AS nth,
    unnest([
        'KEV', 'Ransomware_Affiliation', 'EPSS_Above_Threshold', 'ExploitDB', 'Metasploit_Module',
        'POC_In_Github', 'Google_Project_Zero', 'Nuclei', 'Vulncheck_KEV', 'Mitre_PacketStorm'
    ]) AS signal,
    unnest([
        KEV, Ransomware_Affiliation, EPSS_Above_Threshold, ExploitDB, Metasploit_Module,
        POC_In_Github, Google_Project_Zero, Nuclei, Vulncheck_KEV, Mitre_PacketStorm
    ]) = 1 AS is_on
FROM catalogue_enrich
