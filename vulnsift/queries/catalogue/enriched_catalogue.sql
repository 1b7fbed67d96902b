-- uses: catalogue_reconcile, kev_load, epss_load, exploit_signal_stream
-- The reconciled catalogue with every signal, ready to be scored.
SELECT
    CVE_ID,
    catalogue_reconcile.* EXCLUDE (CVE_ID, Mitre_PacketStorm),
    coalesce(KEV, 0) AS KEV,
    coalesce(Ransomware_Affiliation, 0) AS Ransomware_Affiliation,
    coalesce(EPSS_Above_Threshold::INT, 0) AS EPSS_Above_Threshold,
    coalesce(ExploitDB, 0) AS ExploitDB,
    coalesce(Metasploit_Module, 0) AS Metasploit_Module,
    coalesce(POC_In_Github, 0) AS POC_In_Github,
    coalesce(Google_Project_Zero, 0) AS Google_Project_Zero,
    coalesce(Nuclei, 0) AS Nuclei,
    coalesce(Vulncheck_KEV, 0) AS Vulncheck_KEV,
    coalesce(Mitre_PacketStorm::INT, 0) AS Mitre_PacketStorm,
    EPSS,
    EPSS_Percentile,
    {policy} AS policy
FROM catalogue_reconcile
FULL JOIN kev_load USING (CVE_ID)
FULL JOIN epss_load USING (CVE_ID)
FULL JOIN exploit_signal_stream USING (CVE_ID)
