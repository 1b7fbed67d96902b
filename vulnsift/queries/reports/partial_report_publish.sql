-- uses: scores(enriched_catalogue)
SELECT
    CVE_ID, base_severity, base_score, temporal_severity, temporal_score, exploit_maturity, temporal_vector,
    KEV, Ransomware_Affiliation, EPSS_Above_Threshold, ExploitDB, Metasploit_Module, POC_In_Github,
    Google_Project_Zero, Nuclei, Vulncheck_KEV, Mitre_PacketStorm AS PacketStorm, Sum_of_Flagging_Sources,
    EPSS, EPSS_Percentile, cvss_version_used, cvss_report_confidence, cvss_has_reference,
    NVD_Description, Mitre_Description
FROM scores_of_enriched_catalogue
