-- uses: catalogue_reconcile
-- Each side's own vector for each CVE, without its temporal metrics.
SELECT
    *,
    array_to_string([p FOR p IN string_split(published, '/') IF NOT regexp_matches(p, '^(E|RL|RC):')], '/') AS vector
FROM (
    SELECT CVE_ID, 'nvd' AS side, NVD_vectorString AS published, NVD_version AS version FROM catalogue_reconcile
    UNION ALL
    SELECT CVE_ID, 'mitre', Mitre_vectorString, Mitre_version FROM catalogue_reconcile
)
