-- uses: mitre_decoded_files
-- The records that count, each with its chosen CVSS object.
SELECT
    file_path,
    cve_id,
    record -> 'cveMetadata' AS meta,
    record -> '$.containers.cna' AS cna,
    [
        candidate
        FOR candidate IN flatten([
            json_extract(metric, ['cvssV4_0', 'cvssV3_1', 'cvssV3_0', 'cvssV2_0'])
            FOR metric IN json_extract(record, '$.containers.cna.metrics[*]')
        ])
        IF json_type(candidate) = 'OBJECT'
    ][1] AS cvss
FROM mitre_decoded_files
WHERE contains(file_path, '/') AND cve_id IS NOT NULL
