-- uses: nvd_daily_refresh
-- The current snapshot's vectors, as published and without their temporal metrics.
SELECT DISTINCT
    NVD_vectorString,
    NVD_version,
    array_to_string([p FOR p IN string_split(NVD_vectorString, '/') IF NOT regexp_matches(p, '^(E|RL|RC):')], '/')
        AS vector,
    NVD_version AS version
FROM nvd_daily_refresh
