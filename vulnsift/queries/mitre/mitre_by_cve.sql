-- uses: mitre_catalogue_load
-- One flat record per id.
SELECT * FROM mitre_catalogue_load QUALIFY row_number() OVER (PARTITION BY Mitre_CVE_ID ORDER BY file_path) = 1
