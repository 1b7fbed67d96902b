-- uses: mitre_by_cve
SELECT
    Mitre_CVE_ID, file_path, Mitre_Date_Updated, Mitre_Report_State, Mitre_Assigner_Org, Mitre_Impacted_Product,
    Mitre_PacketStorm, Mitre_version, Mitre_vectorString
FROM mitre_by_cve
