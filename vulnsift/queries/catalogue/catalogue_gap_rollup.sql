-- uses: catalogue_reconcile
WITH labelled AS (
    SELECT
        if(regexp_matches(CVE_ID, '^CVE-\d{4}-'), CVE_ID[5:8], 'other') AS id_year,
        coalesce(Mitre_Assigner_Org, 'Unknown Assigner Org') AS body,
        CVE_TrueUp_Missing AS missing
    FROM catalogue_reconcile
)
SELECT
    CASE grouping(id_year, body) WHEN 0 THEN 'assigner' WHEN 1 THEN 'year' ELSE 'total' END AS grain,
    coalesce(id_year, 'ALL') AS cve_year,
    coalesce(body, 'ALL') AS assigner,
    count(*) FILTER (missing = '') AS n_both,
    count(*) FILTER (missing = 'NVD') AS n_missing_nvd,
    count(*) FILTER (missing = 'MITRE') AS n_missing_mitre
FROM labelled
GROUP BY ROLLUP (id_year, body)
