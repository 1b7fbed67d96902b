-- uses: nvd_daily_refresh, mitre_by_cve
SELECT
    coalesce(NVD_CVE_ID, Mitre_CVE_ID) AS CVE_ID,
    CASE WHEN Mitre_CVE_ID IS NULL THEN 'MITRE' WHEN NVD_CVE_ID IS NULL THEN 'NVD' ELSE '' END AS CVE_TrueUp_Missing,
    NVD_Vulnerability_Status, NVD_Description, NVD_Patch, NVD_has_reference, NVD_version, NVD_vectorString,
    Mitre_Report_State, Mitre_Assigner_Org, Mitre_Description, Mitre_References, Mitre_PacketStorm,
    Mitre_version, Mitre_vectorString
FROM nvd_daily_refresh FULL JOIN mitre_by_cve ON NVD_CVE_ID = Mitre_CVE_ID
