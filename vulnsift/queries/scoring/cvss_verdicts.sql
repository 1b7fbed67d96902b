-- Each distinct (vector, version) of the table "given", with its family, verdict and metrics.
WITH vectors AS (
    SELECT DISTINCT
        vector,
        version,
        CASE
            WHEN version IN ('2', '2.0') THEN 2
            WHEN version IN ('3', '3.0', '3.1') THEN 3
            WHEN version IN ('4', '4.0') THEN 4
        END AS family
    FROM given
), grammar(family, required, known) AS (
    VALUES
    (
        2,
        ['AV', 'AC', 'Au', 'C', 'I', 'A'],
        'AV:[LAN]|AC:[HML]|Au:[MSN]|[CIA]:[NPC]|E:(U|POC|F|H|ND)|RL:(OF|TF|W|U|ND)|RC:(UC|UR|C|ND)'
        || '|CDP:(N|L|LM|MH|H|ND)|TD:(N|L|M|H|ND)|[CIA]R:(L|M|H|ND)'
    ),
    (
        3,
        ['AV', 'AC', 'PR', 'UI', 'S', 'C', 'I', 'A'],
        'M?(AV:[NALP]|AC:[LH]|PR:[NLH]|UI:[NR]|S:[UC]|[CIA]:[HLN])|M(AV|AC|PR|UI|[SCIA]):X'
        || '|E:[UPFHX]|RL:[OTWUX]|RC:[URCX]|[CIA]R:[LMHX]'
    ),
    (
        4,
        ['AV', 'AC', 'AT', 'PR', 'UI', 'VC', 'VI', 'VA', 'SC', 'SI', 'SA'],
        'M?(AV:[NALP]|AC:[LH]|AT:[NP]|PR:[NLH]|UI:[NPA]|[VS][CIA]:[HLN])|M(A[VCT]|PR|UI|[VS][CIA]):X|MS[IA]:S'
        || '|E:[APUX]|[CIA]R:[LMHX]|S:[NPX]|AU:[NYX]|R:[AUIX]|V:[DCX]|RE:[LMHX]|U:(Clear|Green|Amber|Red|X)'
    )
), cut AS (
    SELECT
        *,
        string_split(vector, '/')[if(family = 2, 1, 2):] AS pieces,
        [split_part(piece, ':', 1) FOR piece IN pieces] AS names
    FROM vectors LEFT JOIN grammar USING (family)
)
SELECT
    vector,
    version,
    family,
    CASE
        WHEN coalesce(vector, '') = '' THEN 'no_vector'
        WHEN family IS NULL THEN 'no_family'
        WHEN family = 2 AND vector LIKE 'CVSS:%' THEN 'bad_prefix'
        WHEN family = 3 AND vector[:9] NOT IN ('CVSS:3.0/', 'CVSS:3.1/') THEN 'bad_prefix'
        WHEN family = 4 AND vector[:9] != 'CVSS:4.0/' THEN 'bad_prefix'
        WHEN NOT regexp_full_match(array_to_string(pieces, '/') || '/', '((' || known || ')/)+') THEN 'bad_component'
        WHEN list_unique(names) < len(names) THEN 'repeated_metric'
        WHEN NOT list_has_all(names, required) THEN 'missing_metric'
        ELSE 'valid'
    END AS verdict,
    CASE WHEN verdict = 'valid' THEN map(names, [split_part(piece, ':', 2) FOR piece IN pieces]) END AS m
FROM cut
