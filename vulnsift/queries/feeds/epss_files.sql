-- The validly named probability files, numbered by date.
WITH named AS (
    SELECT DISTINCT
        file_name,
        try_cast(regexp_extract(file_name, '^epss_scores-(\d{4}-\d\d-\d\d)\.csv\.gz$', 1) AS DATE) AS score_date
    FROM epss_scores
)
SELECT *, row_number() OVER (ORDER BY score_date) AS file_no FROM named WHERE score_date IS NOT NULL
