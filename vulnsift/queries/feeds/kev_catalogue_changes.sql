-- uses: kev_dated_entries, kev_editions
WITH steps AS (
    SELECT data_date AS edition_date, lag(data_date) OVER (ORDER BY data_date) AS previous_date
    FROM (SELECT DISTINCT data_date FROM kev_dated_entries)
    QUALIFY previous_date IS NOT NULL
), earlier AS (
    SELECT steps.*, CVE_ID, Ransomware_Affiliation AS old_flag FROM steps JOIN kev_editions ON data_date = previous_date
), later AS (
    SELECT steps.*, CVE_ID, Ransomware_Affiliation AS new_flag FROM steps JOIN kev_editions ON data_date = edition_date
)
SELECT
    edition_date,
    CVE_ID,
    previous_date,
    CASE
        WHEN old_flag IS NULL THEN 'added'
        WHEN new_flag IS NULL THEN 'removed'
        WHEN new_flag > old_flag THEN 'ransomware_on'
        ELSE 'ransomware_off'
    END AS change_kind
FROM earlier FULL JOIN later USING (edition_date, previous_date, CVE_ID)
WHERE old_flag IS DISTINCT FROM new_flag
