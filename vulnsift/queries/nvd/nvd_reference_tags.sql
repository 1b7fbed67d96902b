WITH listed AS (
    SELECT entry_id, cve_id, unnest(refs) AS link, generate_subscripts(refs, 1) AS nth
    FROM (SELECT DISTINCT ON (entry_id) * FROM nvd_entries)
)
SELECT
    entry_id,
    link.url AS url,
    cve_id,
    count(*)::INT AS n_listed,
    arg_max(coalesce(array_to_string(link.tags, '|'), ''), nth) AS tags,
    coalesce(bool_or(list_contains([upper(tag) FOR tag IN link.tags], 'PATCH')), false) AS patch_evidence
FROM listed
WHERE link.url IS NOT NULL
GROUP BY ALL
