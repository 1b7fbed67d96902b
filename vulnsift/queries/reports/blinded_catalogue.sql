-- uses: enriched_catalogue
-- The enriched catalogue without the signals of the known-exploited lists.
SELECT * REPLACE (0 AS KEV, 0 AS Ransomware_Affiliation, 0 AS Vulncheck_KEV), enriched_catalogue.KEV = 1 AS is_exploited
FROM enriched_catalogue
