-- uses: opened_envelopes
-- Every line that is not blank, parsed if it can be.
SELECT download, try_cast(line AS JSON) AS entry
FROM (SELECT download, unnest(string_split(text, chr(10))) AS line FROM opened_envelopes WHERE feed = 'nuclei')
WHERE regexp_matches(line, '[^[:space:]]')
