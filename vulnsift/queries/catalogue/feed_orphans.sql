-- uses: signal_values, catalogue_reconcile
SELECT
    orphans.CVE_ID,
    string_agg(signal, ',' ORDER BY nth) AS signals,
    regexp_full_match(orphans.CVE_ID, 'CVE-\d{4}-\d{4,}') AS well_formed,
    known.CVE_ID AS likely_id
FROM signal_values AS orphans
LEFT JOIN catalogue_reconcile AS known ON known.CVE_ID = translate(
    regexp_replace(orphans.CVE_ID, '^[[:space:]]+|[[:space:]]+$', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz',
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
)
WHERE orphans.CVE_TrueUp_Missing IS NULL AND is_on
GROUP BY ALL
