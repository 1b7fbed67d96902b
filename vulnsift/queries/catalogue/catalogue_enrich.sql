-- uses: enriched_catalogue
SELECT
    CVE_ID, CVE_TrueUp_Missing, KEV, Ransomware_Affiliation, EPSS_Above_Threshold, ExploitDB, Metasploit_Module,
    POC_In_Github, Google_Project_Zero, Nuclei, Vulncheck_KEV, Mitre_PacketStorm, EPSS, EPSS_Percentile
FROM enriched_catalogue
