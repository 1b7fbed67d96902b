-- uses: mitre_records
SELECT
    file_path,
    cve_id AS Mitre_CVE_ID,
    coalesce(meta ->> 'datePublished', 'Unknown Date Published') AS Mitre_Date_Published,
    coalesce(meta ->> 'dateUpdated', 'Unknown Date Updated') AS Mitre_Date_Updated,
    coalesce(cna ->> '$.descriptions[0].value', '') AS Mitre_Description,
    coalesce(cna ->> '$.problemTypes[0].descriptions[0].description', '') AS Mitre_Problem_Description,
    coalesce(array_to_string(cna ->> '$.references[*].url', '; '), '') AS Mitre_References,
    coalesce(meta ->> 'assignerShortName', 'Unknown Assigner Org') AS Mitre_Assigner_Org,
    coalesce(cna ->> '$.affected[0].product', 'Unknown Product') AS Mitre_Impacted_Product,
    CASE WHEN json_type(cna, '$.affected[0].versions') = 'ARRAY'
        THEN coalesce(array_to_string([
            coalesce(v ->> 'version', 'Unspecified') || ' (' || coalesce(v ->> 'status', 'No status') || ')'
            FOR v IN json_extract(cna, '$.affected[0].versions[*]')
        ], '; '), '')
        ELSE 'No versions available'
    END AS Mitre_Impacted_Product_Versions,
    coalesce(meta ->> 'state', '') AS Mitre_Report_State,
    coalesce(list_bool_or([
        url LIKE '%packetstorm%' AND regexp_matches(url, 'exploit|/files/') AND url NOT LIKE '%advisories%'
        FOR url IN json_extract_string(cna, '$.references[*].url')
    ]), false) AS Mitre_PacketStorm,
    cvss ->> 'version' AS Mitre_version,
    cvss ->> 'vectorString' AS Mitre_vectorString,
    try_cast(cvss ->> 'baseScore' AS DOUBLE) AS Mitre_baseScore,
    cvss ->> 'baseSeverity' AS Mitre_baseSeverity
FROM mitre_records
