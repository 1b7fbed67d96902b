-- uses: nvd_judged_entries
-- Every usable entry as a flat row.
SELECT
    run_date,
    in_window,
    [coalesce(d.value, '') FOR d IN flatten([w.description FOR w IN weaknesses])] AS cwes,
    entry_id,
    cve_id AS NVD_CVE_ID,
    coalesce(source_identifier, '') AS NVD_Source_Identifier,
    coalesce(published, '') AS NVD_Date_Published,
    coalesce(last_modified, '') AS NVD_Date_Updated,
    coalesce(vuln_status, '') AS NVD_Vulnerability_Status,
    coalesce([d.value FOR d IN descriptions IF d.lang = 'en'][1], '') AS NVD_Description,
    coalesce(configurations, '[]') AS NVD_CPEs,
    coalesce(array_to_string(cwes, ';'), '') AS NVD_CWEs,
    coalesce(list_unique([r.url FOR r IN refs]), 0)::INT AS n_urls,
    has_patch AS NVD_Patch,
    coalesce(len(refs) > 0, false) AS NVD_has_reference,
    metric.cvssData.version AS NVD_version,
    metric.cvssData.vectorString AS NVD_vectorString,
    metric.cvssData.baseScore AS NVD_baseScore,
    metric.cvssData.baseSeverity AS NVD_baseSeverity
FROM nvd_judged_entries
WHERE outcome = 'usable'
