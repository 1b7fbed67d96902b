-- uses: cvss_scores(catalogue_vectors)
WITH sides AS (
    FROM catalogue_vectors JOIN cvss_scores_of_catalogue_vectors USING (vector, version)
)
SELECT
    CVE_ID,
    nvd.family AS nvd_family,
    mitre.family AS mitre_family,
    nvd.base_score AS nvd_score,
    mitre.base_score AS mitre_score,
    nvd.base_severity AS nvd_severity,
    mitre.base_severity AS mitre_severity
FROM sides AS nvd JOIN sides AS mitre USING (CVE_ID)
WHERE nvd.side = 'nvd' AND mitre.side = 'mitre' AND nvd.base_tenths != mitre.base_tenths
