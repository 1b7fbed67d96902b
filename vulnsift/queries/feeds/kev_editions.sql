-- uses: kev_dated_entries
-- Every edition, one row per CVE.
SELECT
    cve_id AS CVE_ID,
    1 AS KEV,
    if(known_ransomware_campaign_use = 'Known', 1, 0) AS Ransomware_Affiliation,
    data_date,
    date_added,
    due_date
FROM kev_dated_entries
WHERE cve_id != ''
QUALIFY row_number() OVER (PARTITION BY data_date, cve_id ORDER BY kev_entry_id) = 1
