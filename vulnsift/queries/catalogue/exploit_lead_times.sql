-- uses: nvd_daily_refresh, kev_editions, kev_load
WITH exploits AS (
    SELECT
        nullif(regexp_extract(codes, 'CVE-\d{4}-\d{4,7}'), '') AS CVE_ID,
        min(try_cast(regexp_extract(date_published, '^\d{4}-\d\d-\d\d') AS DATE)) AS exploit_date
    FROM exploitdb_rows
    GROUP BY ALL
), listed AS (
    SELECT CVE_ID, try_cast(regexp_extract(date_added, '^\d{4}-\d\d-\d\d') AS DATE) AS kev_date
    FROM kev_load JOIN kev_editions USING (CVE_ID, data_date)
), published AS (
    SELECT
        NVD_CVE_ID AS CVE_ID,
        try_cast(regexp_extract(NVD_Date_Published, '^\d{4}-\d\d-\d\d') AS DATE) AS published_date
    FROM nvd_daily_refresh
)
SELECT *, (exploit_date - published_date)::INT AS days_to_exploit, (kev_date - published_date)::INT AS days_to_kev
FROM published LEFT JOIN exploits USING (CVE_ID) LEFT JOIN listed USING (CVE_ID)
WHERE exploit_date IS NOT NULL OR kev_date IS NOT NULL
