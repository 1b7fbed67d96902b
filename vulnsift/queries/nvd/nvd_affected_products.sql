-- uses: nvd_daily_refresh
WITH items AS (
    SELECT NVD_CVE_ID AS CVE_ID, unnest(json_extract(try_cast(NVD_CPEs AS JSON), '$[*].nodes[*].cpeMatch[*]')) AS item
    FROM nvd_daily_refresh
), names AS (
    SELECT DISTINCT CVE_ID, item ->> 'criteria' AS criteria FROM items WHERE (item -> 'vulnerable')::VARCHAR = 'true'
), cut AS (
    SELECT
        CVE_ID,
        [replace(field, chr(1), '\:') FOR field IN string_split(replace(criteria, '\:', chr(1)), ':')] AS fields
    FROM names
    WHERE starts_with(criteria, 'cpe:2.3:')
)
SELECT CVE_ID, fields[4] AS vendor, fields[5] AS product, count(*)::INT AS n_criteria
FROM cut
WHERE len(fields) >= 5
GROUP BY ALL
