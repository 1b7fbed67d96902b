-- uses: opened_envelopes
-- The ids that each module refers to.
SELECT [id FOR id IN json_extract_string(module, '$.references[*]') IF starts_with(id, 'CVE-')] AS ids
FROM (
    SELECT unnest(json_extract(try_cast(text AS JSON), '$.*')) AS module FROM opened_envelopes WHERE feed = 'metasploit'
)
