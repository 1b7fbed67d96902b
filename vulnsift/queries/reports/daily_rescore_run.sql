-- uses: scores(enriched_catalogue)
SELECT
    CVE_ID, CVE_TrueUp_Missing, KEV, Ransomware_Affiliation, EPSS_Above_Threshold, ExploitDB, Metasploit_Module,
    POC_In_Github, Google_Project_Zero, Nuclei, Vulncheck_KEV, Mitre_PacketStorm, EPSS,
    cvss_vector_used, cvss_version_used, cvss_report_confidence, cvss_has_reference, Sum_of_Flagging_Sources,
    exploit_maturity, temporal_vector, base_score, base_severity, temporal_score, temporal_severity
FROM scores_of_enriched_catalogue
