-- The table "given" with its temporal vector. Its column "policy" is 'count', 'rules' or 'legacy'.
WITH inputs AS (
    SELECT
        *,
        coalesce(nvd_vectorstring, mitre_vectorstring) AS published_vector,
        [
            coalesce(signal = 1, false)::INT
            FOR signal IN [
                kev, ransomware_affiliation, epss_above_threshold::INT, exploitdb, metasploit_module,
                poc_in_github, google_project_zero, nuclei, vulncheck_kev, mitre_packetstorm::INT
            ]
        ] AS signals
    FROM given
), levels AS (
    SELECT
        *,
        CASE
            WHEN policy = 'legacy' THEN replace(published_vector, 'E:', '')
            WHEN published_vector IS NOT NULL THEN coalesce(array_to_string(
                [p FOR p IN string_split(published_vector, '/') IF NOT regexp_matches(p, '^(E|RL|RC):')], '/'
            ), '')
        END AS cvss_vector_used,
        coalesce(nvd_version, mitre_version) AS cvss_version_used,
        coalesce(nvd_vulnerability_status, mitre_report_state) AS cvss_report_confidence,
        coalesce(nvd_has_reference, length(mitre_references) > 0, false) AS cvss_has_reference,
        list_sum(signals)::INT AS Sum_of_Flagging_Sources,
        signals[1] + signals[4] + signals[6] + signals[8] AS n_sightings,
        (n_sightings >= 2)::INT + signals[2] + signals[5] AS n_facts,
        CASE
            WHEN policy = 'rules' THEN [least(n_sightings, 1) + 1, 3, 4, 4][n_facts + 1]
            WHEN cvss_version_used IN ('4', '4.0') THEN [1, 2, 2, 2, 2, 4, 4, 4, 4, 4, 4][Sum_of_Flagging_Sources + 1]
            ELSE [1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 4][Sum_of_Flagging_Sources + 1]
        END AS maturity,
        CASE WHEN policy = 'legacy' THEN 2 WHEN nvd_patch THEN 1 WHEN cvss_has_reference THEN 2 ELSE 3 END AS remedy,
        CASE
            WHEN cvss_report_confidence = 'REJECTED' THEN 3
            WHEN cvss_report_confidence IN ('Received', 'Awaiting Analysis', 'Undergoing Analysis') THEN 2
            ELSE 1
        END AS doubt
    FROM inputs
)
SELECT
    *,
    ['unproven', 'poc', 'functional', 'high'][maturity] AS maturity_level,
    CASE
        WHEN cvss_version_used IN ('2', '2.0') THEN format(
            'E:{}/RL:{}/RC:{}', ['U', 'POC', 'F', 'H'][maturity], ['OF', 'TF', 'U'][remedy], ['C', 'UR', 'UC'][doubt]
        )
        WHEN cvss_version_used IN ('3', '3.0', '3.1') THEN format(
            'E:{}/RL:{}/RC:{}', ['U', 'P', 'F', 'H'][maturity], ['O', 'T', 'U'][remedy], ['C', 'R', 'U'][doubt]
        )
        WHEN cvss_version_used IN ('4', '4.0') THEN ['E:U', 'E:P', 'E:A', 'E:A'][maturity]
        ELSE ''
    END AS exploit_maturity,
    nullif(cvss_vector_used, '') || '/' || exploit_maturity AS temporal_vector
FROM levels
