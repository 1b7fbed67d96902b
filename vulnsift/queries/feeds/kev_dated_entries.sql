-- The entries that belong to an edition.
SELECT *, try_cast(replace(catalog_version, '.', '-') AS DATE) AS data_date
FROM kev_entries
WHERE regexp_full_match(catalog_version, '\d{4}\.\d\d\.\d\d') AND data_date IS NOT NULL
