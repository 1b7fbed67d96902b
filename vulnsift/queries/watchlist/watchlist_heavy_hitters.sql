SELECT cve_id, count(*) AS n_lookups, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM watchlist
WHERE cve_id != ''
GROUP BY cve_id
QUALIFY n_lookups >= 0.002 * n_total
