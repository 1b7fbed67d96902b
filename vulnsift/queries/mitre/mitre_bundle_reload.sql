-- uses: mitre_catalogue_load
SELECT * FROM mitre_catalogue_load
