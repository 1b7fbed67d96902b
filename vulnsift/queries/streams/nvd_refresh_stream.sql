-- uses: nvd_flat_entries
SELECT
    NVD_CVE_ID, run_date, entry_id, NVD_Date_Updated, NVD_Vulnerability_Status, NVD_Description,
    NVD_Patch, NVD_has_reference, NVD_version, NVD_vectorString
FROM nvd_flat_entries
QUALIFY row_number() OVER (PARTITION BY NVD_CVE_ID ORDER BY run_date DESC, entry_id DESC) = 1
