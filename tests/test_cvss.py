"""Test CVSS scores against known values and exact-arithmetic reference implementations of the standards."""

import math
import random
from fractions import Fraction
from itertools import product

import pytest

from tests.builders import (
    V2_HIGH,
    V3_CRITICAL,
    V4_CRITICAL,
    column_by_key,
    create_table_df,
)
from vulnsift.functions.cvss import v2, v3, v4
from vulnsift.functions.cvss.severity import severity
from vulnsift.functions.cvss.vectors import V2, V3, V4, CvssFamily
from vulnsift.operators.scoring import (
    audit_vectors,
    score_as_published,
    score_threat_levels,
)


def vectors(spark, vector_strings):
    return spark.createDataFrame(
        [(vector,) for vector in vector_strings], "vector_string STRING"
    )


def metric_combinations(options: dict[str, str]) -> list[dict[str, str]]:
    return [
        dict(zip(options, values))
        for values in product(*(allowed.split("|") for allowed in options.values()))
    ]


def format_vector(family: CvssFamily, metrics: dict[str, str]) -> str:
    return "".join(family.prefixes[-1:]) + "/".join(
        f"{name}:{value}" for name, value in metrics.items()
    )


def to_fraction(number: float) -> Fraction:
    return Fraction(str(number))


def half_up(number: Fraction) -> int:
    return math.floor(number + Fraction(1, 2))


KNOWN_V2 = {
    "AV:N/AC:L/Au:N/C:N/I:N/A:C/E:F/RL:OF/RC:C": (7.8, "HIGH", 6.4, "MEDIUM"),
    "AV:N/AC:L/Au:N/C:C/I:C/A:C/E:F/RL:OF/RC:C": (10.0, "HIGH", 8.3, "HIGH"),
    "AV:L/AC:H/Au:N/C:C/I:C/A:C/E:POC/RL:OF/RC:C": (6.2, "MEDIUM", 4.9, "MEDIUM"),
    f"RC:UR/{V2_HIGH}/E:U/RL:TF/TD:N": (7.5, "HIGH", 5.5, "MEDIUM"),
    "AV:N/AC:L/Au:N/C:N/I:N/A:N/E:ND": (0.0, "LOW", 0.0, "LOW"),
}
KNOWN_V3 = {
    f"{V3_CRITICAL}/E:U/RL:O/RC:C": (9.8, "CRITICAL", 8.5, "HIGH"),
    f"{V3_CRITICAL}/E:F/RL:T/RC:R/MS:C/MC:N": (9.8, "CRITICAL", 8.8, "HIGH"),
    f"{V3_CRITICAL}/E:X": (9.8, "CRITICAL", 9.8, "CRITICAL"),
    "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H/E:H/RL:O/RC:C": (
        10.0,
        "CRITICAL",
        9.5,
        "CRITICAL",
    ),
    "CVSS:3.0/AV:N/AC:L/PR:N/UI:R/S:C/C:L/I:L/A:N/E:P/RL:T/RC:R": (
        6.1,
        "MEDIUM",
        5.3,
        "MEDIUM",
    ),
    "CVSS:3.1/AV:L/AC:L/PR:L/UI:N/S:U/C:H/I:H/A:H/E:F/RL:O/RC:C": (
        7.8,
        "HIGH",
        7.2,
        "HIGH",
    ),
    "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:N/I:N/A:N": (0.0, "NONE", 0.0, "NONE"),
}


@pytest.mark.parametrize(
    "family, known", [(V2, KNOWN_V2), (V3, KNOWN_V3)], ids=["v2", "v3"]
)
def test_returns_known_scores_for_requested_family_only(spark, family, known):
    scored_df = score_as_published(
        vectors(spark, [*KNOWN_V2, *KNOWN_V3, V4_CRITICAL, None]), family
    )
    assert {row[0]: row[1:] for row in scored_df.collect()} == known


def test_known_v4_scores(spark):
    expected = {
        V4_CRITICAL: (9.3, 8.1),
        f"{V4_CRITICAL}/E:U/CR:X/MAV:X/RE:M/U:Amber": (9.3, 8.1),
        f"{V4_CRITICAL}/MSI:S": (10.0, 9.4),
        f"{V4_CRITICAL}/MVC:N/MVI:N/MVA:N": (0.0, 0.0),
        "CVSS:4.0/AV:N/AC:L/AT:P/PR:N/UI:P/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N": (7.7, 5.2),
        "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:A/VC:N/VI:N/VA:N/SC:L/SI:L/SA:N": (5.1, 1.2),
    }
    scored_rows = score_threat_levels(vectors(spark, expected)).collect()
    assert {
        row.vector_string: (row.base_score, row.unreported_score) for row in scored_rows
    } == expected


def exact_v2(metrics: dict[str, str]) -> int:
    impact = to_fraction(10.41) * (
        1 - math.prod(1 - to_fraction(v2.IMPACT[metrics[name]]) for name in "CIA")
    )
    exploitability = 20 * math.prod(
        to_fraction(weights[metrics[name]])
        for name, weights in v2.EXPLOITABILITY.items()
    )
    return (
        half_up(
            (
                to_fraction(0.6) * impact
                + to_fraction(0.4) * exploitability
                - to_fraction(1.5)
            )
            * to_fraction(11.76)
        )
        if impact
        else 0
    )


def exact_v3(metrics: dict[str, str]) -> int:
    impact_subscore = 1 - math.prod(
        1 - to_fraction(v3.IMPACT[metrics[name]]) for name in "CIA"
    )
    if metrics["S"] == "C":
        impact = (
            to_fraction(7.52) * (impact_subscore - to_fraction(0.029))
            - to_fraction(3.25) * (impact_subscore - to_fraction(0.02)) ** 15
        )
        privilege_weights = v3.PRIVILEGES_SCOPE_CHANGED
        scope_factor = to_fraction(1.08)
    else:
        impact = to_fraction(6.42) * impact_subscore
        privilege_weights = v3.PRIVILEGES_SCOPE_UNCHANGED
        scope_factor = 1
    metric_weights = v3.EXPLOITABILITY | {"PR": privilege_weights}
    exploitability = to_fraction(8.22) * math.prod(
        to_fraction(weights[metrics[name]]) for name, weights in metric_weights.items()
    )
    return (
        math.ceil(10 * min(10, scope_factor * (impact + exploitability)))
        if impact > 0
        else 0
    )


@pytest.mark.parametrize(
    "family, formula", [(V2, exact_v2), (V3, exact_v3)], ids=["v2", "v3"]
)
def test_all_base_scores_match_reference(spark, family, formula):
    expected = {
        format_vector(family, metrics): formula(metrics) / 10
        for metrics in metric_combinations(family.base)
    }
    assert (
        column_by_key(
            score_as_published(vectors(spark, expected), family),
            "vector_string",
            "base_score",
        )
        == expected
    )


@pytest.mark.parametrize(
    "standard, to_whole", [(v2, half_up), (v3, math.ceil)], ids=["v2", "v3"]
)
def test_all_temporal_scores_match_reference(spark, standard, to_whole):
    cases = []
    for base, *choices in product(
        range(101), *(weights.items() for weights in standard.TEMPORAL.values())
    ):
        components = "".join(
            f"/{name}:{code}" for name, (code, _) in zip(standard.TEMPORAL, choices)
        )
        cases.append(
            (
                base,
                components,
                to_whole(
                    base * math.prod(Fraction(percent, 100) for _, percent in choices)
                ),
            )
        )
    cases_df = spark.createDataFrame(cases, "base INT, components STRING, expected INT")
    assert (
        cases_df.filter(
            f"NOT expected <=> {standard.temporal_tenths('base', 'components')}"
        ).collect()
        == []
    )


# Highest-severity vectors and depth of each equivalence class in the CVSS v4.0 standard.
MOST_SEVERE = {
    ("AV", "PR", "UI"): {
        (0,): (["NNN"], 1),
        (1,): (["ANN", "NLN", "NNP"], 4),
        (2,): (["PNN", "ALP"], 5),
    },
    ("AC", "AT"): {(0,): (["LN"], 1), (1,): (["HN", "LP"], 2)},
    ("VC", "VI", "VA", "CR", "IR", "AR"): {
        (0, 0): (["HHHHHH"], 7),
        (0, 1): (["HHLMMH", "HHHMMM"], 6),
        (1, 0): (["LHHHHH", "HLHHHH"], 8),
        (1, 1): (["LHLHMH", "LHHHMM", "HLHMHM", "HLLMHH", "LLHHHM"], 8),
        (2, 1): (["LLLHHH"], 10),
    },
    ("SC", "SI", "SA"): {(0,): (["HSS"], 6), (1,): (["HHH"], 5), (2,): (["LLL"], 4)},
    (): {(level,): ([""], 1) for level in range(3)},
}


def reference_v4_score(vector_metrics: dict[str, str], threat: str) -> int:
    """Compute the score in tenths per the v4.0 standard, searching each class for a dominating highest-severity vector."""
    defined = {name: value for name, value in vector_metrics.items() if value != "X"}
    m = {name: defined.get(f"M{name}", defined.get(name, "H")) for name in v4.LEVELS}
    eq1_values = m["AV"] + m["PR"] + m["UI"]
    vulnerable_impact = m["VC"] + m["VI"] + m["VA"]
    subsequent_impact = m["SC"] + m["SI"] + m["SA"]
    if vulnerable_impact + subsequent_impact == "NNNNNN":
        return 0
    macrovector = (
        0 if eq1_values == "NNN" else 1 if "N" in eq1_values and m["AV"] != "P" else 2,
        0 if m["AC"] + m["AT"] == "LN" else 1,
        (
            0
            if vulnerable_impact.startswith("HH")
            else 1 if "H" in vulnerable_impact else 2
        ),
        0 if "S" in subsequent_impact else 1 if "H" in subsequent_impact else 2,
        "APU".index(threat),
        0 if any(m[f"{kind}R"] == m[f"V{kind}"] == "H" for kind in "CIA") else 1,
    )
    scores, deductions = v4.top_scores(), []
    for (names, classes), eq_indices in zip(
        MOST_SEVERE.items(), [(0,), (1,), (2, 5), (3,), (4,)]
    ):
        lower_macrovectors = [
            (*macrovector[:i], macrovector[i] + 1, *macrovector[i + 1 :])
            for i in eq_indices
        ]
        if lower_scores := [
            scores[candidate] for candidate in lower_macrovectors if candidate in scores
        ]:
            max_vectors, depth = classes[tuple(macrovector[i] for i in eq_indices)]
            metric_distances = (
                [
                    v4.LEVELS[n].index(m[n]) - v4.LEVELS[n].index(v)
                    for n, v in zip(names, vector)
                ]
                for vector in max_vectors
            )
            distance = next(
                sum(distances)
                for distances in metric_distances
                if min(distances, default=0) >= 0
            )
            deductions.append(
                Fraction((scores[macrovector] - max(lower_scores)) * distance, depth)
            )
    return half_up(
        scores[macrovector] - Fraction(sum(deductions), len(deductions) or 1)
    )


def test_v4_base_and_sampled_environmental_scores_match_reference(spark):
    rng = random.Random(4)
    options = {
        name: values.split("|") for name, values in (V4.base | V4.optional).items()
    }
    sampled = [
        {name: rng.choice(values) for name, values in options.items()}
        for _ in range(20_000)
    ]
    cases = {
        format_vector(V4, metrics): metrics
        for metrics in metric_combinations(V4.base) + sampled
    }
    scored_rows = (
        score_threat_levels(vectors(spark, cases)).drop("base_severity").collect()
    )
    assert len(scored_rows) == len(cases)
    for vector, *scores in scored_rows:
        assert scores == [
            reference_v4_score(cases[vector], threat) / 10 for threat in "APU"
        ], vector
        assert scores == sorted(scores, reverse=True), vector


def test_severity_bands(spark):
    scores_df = spark.createDataFrame(
        [(n,) for n in (None, 0, 1, 39, 40, 69, 70, 89, 90, 100)], "tenths INT"
    )
    v3_bands, v2_bands = zip(
        *scores_df.selectExpr(
            severity("tenths", "3"), severity("tenths", "2")
        ).collect()
    )
    assert v3_bands == (
        None,
        "NONE",
        "LOW",
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "HIGH",
        "CRITICAL",
        "CRITICAL",
    )
    assert v2_bands == (
        None,
        "LOW",
        "LOW",
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "HIGH",
        "HIGH",
        "HIGH",
    )


def test_audit_reports_each_validation_failure_reason(spark):
    cases = [
        (None, "3.1", "no_vector"),
        ("E:U/RL:O", "3.1", "no_vector"),
        (V3_CRITICAL, "3.2", "no_family"),
        (V3_CRITICAL, "2.0", "bad_prefix"),
        (V4_CRITICAL, "3", "bad_prefix"),
        (f"{V3_CRITICAL}/", "3.1", "bad_component"),
        (f"{V3_CRITICAL}\n", "3.1", "bad_component"),
        (V2_HIGH.lower(), "2", "bad_component"),
        (f"{V4_CRITICAL}/MSC:S", "4.0", "bad_component"),
        (V3_CRITICAL + "/A:H" * 20_000, "3.1", "repeated_metric"),
        (V3_CRITICAL.removesuffix("/A:H") + "/MA:H", "3.1", "missing_metric"),
        (f"{V3_CRITICAL}/E:nonsense/E:U", "3.0", "valid"),
        ("/".join(reversed(V2_HIGH.split("/"))), "2.0", "valid"),
    ]
    rows = [
        dict(row_id=n, nvd_vectorstring=vector, nvd_version=version)
        for n, (vector, version, _) in enumerate(cases)
    ]
    verdicts = column_by_key(
        audit_vectors(create_table_df(spark, "scoring_inputs", rows)),
        "row_id",
        "verdict",
    )
    assert verdicts == {n: verdict for n, (*_, verdict) in enumerate(cases)}
