SELECT DISTINCT id ->> '$' AS CVE_ID, 1 AS Vulncheck_KEV
FROM (SELECT unnest(json_extract(try_cast(try(decode(payload)) AS JSON), '$[*].cve[*]')) AS id FROM vulncheck_members)
WHERE json_type(id) = 'VARCHAR' AND CVE_ID != ''
