-- uses: cvss_verdicts, cvss4_top_scores
-- The verdicts on the table "given", with base and temporal scores. A vector's own temporal metrics count.
WITH v2_parts AS (
    SELECT
        *,
        10.41 * (1 - list_product([1 - [0, 0.275, 0.660][strpos('NPC', m[x])]::DOUBLE FOR x IN ['C', 'I', 'A']]))
            AS impact,
        20::DOUBLE * [0.395, 0.646, 1.0][strpos('LAN', m['AV'])] * [0.35, 0.61, 0.71][strpos('HML', m['AC'])]
            * [0.45, 0.56, 0.704][strpos('MSN', m['Au'])] AS ease
    FROM cvss_verdicts
    WHERE verdict = 'valid' AND family = 2
), v2 AS (
    SELECT
        vector,
        version,
        if(impact = 0, 0, round((0.6 * impact + 0.4 * ease - 1.5) * 11.76))::INT AS base_tenths,
        round(
            base_tenths
            * CASE m['E'] WHEN 'U' THEN 0.85 WHEN 'POC' THEN 0.90 WHEN 'F' THEN 0.95 ELSE 1.00 END
            * CASE m['RL'] WHEN 'OF' THEN 0.87 WHEN 'TF' THEN 0.90 WHEN 'W' THEN 0.95 ELSE 1.00 END
            * CASE m['RC'] WHEN 'UC' THEN 0.90 WHEN 'UR' THEN 0.95 ELSE 1.00 END
        )::INT AS temporal_tenths
    FROM v2_parts
), v3_parts AS (
    SELECT
        *,
        1 - list_product([1 - [0.56, 0.22, 0][strpos('HLN', m[x])]::DOUBLE FOR x IN ['C', 'I', 'A']]) AS iss,
        if(m['S'] = 'U', 6.42 * iss, 7.52 * (iss - 0.029) - 3.25 * pow(iss - 0.02, 15)) AS impact,
        8.22::DOUBLE * [0.85, 0.62, 0.55, 0.2][strpos('NALP', m['AV'])] * if(m['AC'] = 'L', 0.77, 0.44)
            * if(m['S'] = 'U', [0.85, 0.62, 0.27], [0.85, 0.68, 0.5])[strpos('NLH', m['PR'])]
            * if(m['UI'] = 'N', 0.85, 0.62) AS ease
    FROM cvss_verdicts
    WHERE verdict = 'valid' AND family = 3
), v3 AS (
    SELECT
        vector,
        version,
        if(impact <= 0, 0, ceil(round(least(10, (impact + ease) * if(m['S'] = 'C', 1.08, 1)) * 100000) / 10000))::INT
            AS base_tenths,
        ceil(
            base_tenths
            * CASE m['E'] WHEN 'U' THEN 0.91 WHEN 'P' THEN 0.94 WHEN 'F' THEN 0.97 ELSE 1.00 END
            * CASE m['RL'] WHEN 'O' THEN 0.95 WHEN 'T' THEN 0.96 WHEN 'W' THEN 0.97 ELSE 1.00 END
            * CASE m['RC'] WHEN 'U' THEN 0.92 WHEN 'R' THEN 0.96 ELSE 1.00 END
        )::INT AS temporal_tenths
    FROM v3_parts
), v4_levels AS (
    SELECT
        vector,
        version,
        strpos('NALP', coalesce(nullif(m['MAV'], 'X'), m['AV'])) - 1 AS av,
        strpos('LH', coalesce(nullif(m['MAC'], 'X'), m['AC'])) - 1 AS ac,
        strpos('NP', coalesce(nullif(m['MAT'], 'X'), m['AT'])) - 1 AS att,
        strpos('NLH', coalesce(nullif(m['MPR'], 'X'), m['PR'])) - 1 AS pr,
        strpos('NPA', coalesce(nullif(m['MUI'], 'X'), m['UI'])) - 1 AS ui,
        [strpos('HLN', coalesce(nullif(m['M' || x], 'X'), m[x])) - 1 FOR x IN ['VC', 'VI', 'VA']] AS own,
        [strpos('SHLN', coalesce(nullif(m['M' || x], 'X'), m[x])) - 1 FOR x IN ['SC', 'SI', 'SA']] AS onward,
        [strpos('HML', coalesce(nullif(m[x], 'X'), 'H')) - 1 FOR x IN ['CR', 'IR', 'AR']] AS needs,
        strpos('APU', coalesce(nullif(m['E'], 'X'), 'A')) - 1 AS eq5
    FROM cvss_verdicts
    WHERE verdict = 'valid' AND family = 4
), v4_classes AS (
    SELECT
        *,
        CASE WHEN av + pr + ui = 0 THEN 0 WHEN av * pr * ui = 0 AND av != 3 THEN 1 ELSE 2 END AS eq1,
        if(ac + att = 0, 0, 1) AS eq2,
        CASE WHEN own[1] + own[2] = 0 THEN 0 WHEN 0 IN own THEN 1 ELSE 2 END AS eq3,
        CASE WHEN 0 IN onward THEN 0 WHEN 1 IN onward THEN 1 ELSE 2 END AS eq4,
        if(0 IN [own[i] + needs[i] FOR i IN [1, 2, 3]], 0, 1) AS eq6,
        list_position(['00', '01', '10', '11', '21'], concat(eq3, eq6)) AS joint,
        concat(eq1, eq2, eq3, eq4, eq5, eq6)::INT AS macrovector
    FROM v4_levels
), v4_steps AS (
    -- One row per way to make the macrovector milder, with the distance already gone, in 840ths of the class.
    SELECT *, unnest([
        {class: 1, step: 100000, gone: (av + pr + ui - [0, 1, 3][eq1 + 1]) * 840 // [1, 4, 5][eq1 + 1]},
        {class: 2, step: 10000, gone: (ac + att - eq2) * 840 // (eq2 + 1)},
        {class: 4, step: 100, gone: (list_sum(onward) - [1, 3, 6][eq4 + 1]) * 840 // (6 - eq4)},
        {class: 5, step: 10, gone: 0}
    ] || [
        {class: 3, step: step, gone: (list_sum(own || needs) - [0, 3, 1, 3, 3][joint]) * 840 // [7, 6, 8, 8, 10][joint]}
        FOR step IN [1000, 1]
    ]) AS way
    FROM v4_classes
), v4_losses AS (
    SELECT
        vector,
        version,
        list_sum(own || onward) = 15 AS is_harmless,
        here.tenths AS top,
        min(here.tenths - milder.tenths) * any_value(way.gone) AS loss
    FROM v4_steps AS steps
    JOIN cvss4_top_scores AS here ON here.macrovector = steps.macrovector
    LEFT JOIN cvss4_top_scores AS milder ON milder.macrovector = steps.macrovector + way.step
    GROUP BY vector, version, is_harmless, top, way.class
), v4 AS (
    SELECT
        vector,
        version,
        if(is_harmless, 0, floor(top - coalesce(avg(loss), 0) / 840 + 0.5 + 1e-9))::INT AS base_tenths,
        base_tenths AS temporal_tenths
    FROM v4_losses
    GROUP BY vector, version, is_harmless, top
), scored AS (
    SELECT
        *,
        [
            CASE
                WHEN t = 0 AND family != 2 THEN 'NONE'
                WHEN t < 40 THEN 'LOW'
                WHEN t < 70 THEN 'MEDIUM'
                WHEN t < if(family = 2, 101, 90) THEN 'HIGH'
                WHEN t <= 100 THEN 'CRITICAL'
            END
            FOR t IN [base_tenths, temporal_tenths]
        ] AS bands
    FROM cvss_verdicts LEFT JOIN (FROM v2 UNION ALL FROM v3 UNION ALL FROM v4) USING (vector, version)
)
SELECT
    * EXCLUDE (m, bands),
    base_tenths / 10 AS base_score,
    bands[1] AS base_severity,
    temporal_tenths / 10 AS temporal_score,
    bands[2] AS temporal_severity
FROM scored
