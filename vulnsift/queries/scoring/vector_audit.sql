-- uses: cvss_verdicts(submitted_vectors)
SELECT
    row_id,
    family,
    verdict,
    m['AV'] AS attack_vector,
    m['AC'] AS attack_complexity,
    coalesce(m['VC'], m['C']) AS confidentiality,
    coalesce(m['VI'], m['I']) AS integrity,
    coalesce(m['VA'], m['A']) AS availability
FROM submitted_vectors AS used
JOIN cvss_verdicts_of_submitted_vectors AS judged
    ON judged.vector IS NOT DISTINCT FROM used.vector AND judged.version IS NOT DISTINCT FROM used.version
