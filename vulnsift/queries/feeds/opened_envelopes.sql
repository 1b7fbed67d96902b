-- Each envelope once, with its decoded text or the reason why it has none.
WITH envelopes AS (
    SELECT 'metasploit' AS feed, sha, content FROM metasploit_blobs
    UNION
    SELECT 'nuclei', sha, content FROM nuclei_blobs
), decoded AS (
    SELECT feed, sha, regexp_replace(content, '[[:space:]]', '', 'g') AS packed, try(from_base64(packed)) AS payload
    FROM envelopes
)
SELECT
    feed,
    sha AS download,
    try(decode(payload)) AS text,
    CASE
        WHEN coalesce(packed, '') = '' THEN 'no_content'
        WHEN payload IS NULL THEN 'bad_base64'
        WHEN text IS NULL THEN 'bad_utf8'
    END AS problem
FROM decoded
