from itertools import pairwise

import pytest

from tests.builders import (
    RUN_DATE,
    V2_HIGH,
    V3_CRITICAL,
    V4_CRITICAL,
    column_by_key,
    create_table_df,
)
from vulnsift import Policy
from vulnsift.operators.scoring import rescore
from vulnsift.plans.rescoring import rescore_and_report
from vulnsift.policy import SIGNALS

BOOLEAN_SIGNALS = ("EPSS_Above_Threshold", "Mitre_PacketStorm")


def submission(
    *signals: str,
    vector: str | None = V3_CRITICAL,
    version: str | None = "3.1",
    **fields,
) -> dict:
    flags = {name.lower(): True if name in BOOLEAN_SIGNALS else 1 for name in signals}
    return dict(flags, nvd_vectorstring=vector, nvd_version=version, **fields)


def table(spark, *rows: dict):
    return create_table_df(
        spark,
        "scoring_inputs",
        [dict(row, row_id=row_id) for row_id, row in enumerate(rows)],
    )


def collect_rescored(spark, *rows: dict, policy: Policy = Policy()):
    return sorted(
        rescore(table(spark, *rows), policy).collect(), key=lambda row: row.row_id
    )


@pytest.mark.parametrize(
    "vector, version, codes",
    [
        (V2_HIGH, "2.0", "U POC POC POC F F F H H H H"),
        (V3_CRITICAL, "3.1", "U P P P F F F H H H H"),
        (V4_CRITICAL, "4.0", "U P P P P A A A A A A"),
    ],
)
def test_maturity_and_score_increase_with_signal_count(spark, vector, version, codes):
    rows = collect_rescored(
        spark,
        *(submission(*SIGNALS[:n], vector=vector, version=version) for n in range(11)),
    )
    assert [
        row.exploit_maturity.split("/")[0].removeprefix("E:") for row in rows
    ] == codes.split()
    assert all(
        prev.temporal_score <= curr.temporal_score <= curr.base_score
        for prev, curr in pairwise(rows)
    )


def test_only_one_and_true_count_as_signals(spark):
    (row,) = collect_rescored(
        spark, submission(kev=2, exploitdb=-1, nuclei=1, mitre_packetstorm=False)
    )
    assert (
        row.KEV,
        row.ExploitDB,
        row.Nuclei,
        row.Vulncheck_KEV,
        row.Sum_of_Flagging_Sources,
    ) == (0, 0, 1, 0, 1)


def test_derives_remediation_level_and_report_confidence(spark):
    rows = collect_rescored(
        spark,
        submission(
            nvd_patch=True,
            nvd_vulnerability_status="Analyzed",
            mitre_report_state="REJECTED",
        ),
        submission(nvd_has_reference=True, nvd_vulnerability_status="Received"),
        submission(nvd_has_reference=False, mitre_references="https://vendor.example"),
        submission(
            mitre_references="https://vendor.example", mitre_report_state="REJECTED"
        ),
        submission(
            vector=V2_HIGH,
            version="2",
            mitre_references="",
            mitre_report_state="REJECTED",
        ),
    )
    expected_suffixes = [
        "E:U/RL:O/RC:C",
        "E:U/RL:T/RC:R",
        "E:U/RL:U/RC:C",
        "E:U/RL:T/RC:U",
        "E:U/RL:U/RC:UC",
    ]
    assert [row.exploit_maturity for row in rows] == expected_suffixes


def test_vector_and_version_fall_back_to_mitre_separately(spark):
    mitre_fields = dict(mitre_vectorstring=V2_HIGH, mitre_version="2.0")
    rows = collect_rescored(
        spark,
        submission(**mitre_fields),
        submission(vector=None, version=None, **mitre_fields),
        submission(vector=None, **mitre_fields),
    )
    assert [(row.base_score, row.verdict) for row in rows] == [
        (9.8, "valid"),
        (7.5, "valid"),
        (None, "bad_prefix"),
    ]


def test_rules_policy_maps_signals_to_maturity_levels(spark):
    expected = {
        ("Vulncheck_KEV", "Google_Project_Zero", *BOOLEAN_SIGNALS): "unproven",
        ("KEV",): "poc",
        ("Metasploit_Module",): "functional",
        ("KEV", "Nuclei", "ExploitDB", "POC_In_Github"): "functional",
        ("KEV", "Nuclei", "Metasploit_Module"): "high",
        ("Ransomware_Affiliation", "Metasploit_Module"): "high",
    }
    rows = collect_rescored(
        spark,
        *(submission(*signals) for signals in expected),
        policy=Policy(maturity="rules"),
    )
    assert [row.maturity_level for row in rows] == list(expected.values())


def test_maturity_thresholds_are_configurable(spark):
    policy = Policy(poc_from=2, functional_from=3, high_from=4)
    rows = collect_rescored(
        spark, *(submission(*SIGNALS[:n]) for n in range(1, 5)), policy=policy
    )
    assert [row.maturity_level for row in rows] == [
        "unproven",
        "poc",
        "functional",
        "high",
    ]


@pytest.mark.parametrize(
    "settings", [dict(maturity="vote"), dict(epss_threshold=40), dict(high_from=2)]
)
def test_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Policy(**settings)


def test_legacy_policy_preserves_known_bugs(spark):
    rows = (
        submission(nvd_patch=True, nvd_has_reference=True),
        submission(vector=f"{V3_CRITICAL}/E:P"),
        submission(vector=f"{V3_CRITICAL}/RL:O"),
        submission(vector=f"{V4_CRITICAL}/RE:M", version="4.0"),
    )

    def collect_scores(policy: Policy) -> list[tuple]:
        return [
            (row.base_score, row.temporal_score)
            for row in collect_rescored(spark, *rows, policy=policy)
        ]

    assert collect_scores(Policy()) == [(9.8, 8.5), (9.8, 9.0), (9.8, 9.0), (9.3, 8.1)]
    assert collect_scores(Policy(legacy=True)) == [
        (9.8, 8.6),
        (None, None),
        (9.8, None),
        (None, None),
    ]
    assert collect_scores(Policy(legacy=True, maturity="rules")) == [
        (9.8, 8.6),
        (9.8, None),
        (9.8, None),
        (9.3, 8.1),
    ]


def test_rescore_overwrites_existing_scores(spark):
    input_df = table(spark, submission("Metasploit_Module"))
    rules_policy = Policy(maturity="rules")
    assert (
        rescore(rescore(input_df), rules_policy).collect()
        == rescore(input_df, rules_policy).collect()
        != rescore(input_df).collect()
    )


def test_rescore_preserves_extra_columns_and_reports_unscored_rows(spark, warehouse):
    input_df = table(
        spark, submission(), submission(vector=""), submission(version="9")
    ).selectExpr("*", "'me' AS owner")
    result_df = rescore_and_report(input_df, ["row_id"], warehouse, RUN_DATE)
    assert column_by_key(result_df, "row_id", "owner") == {0: "me", 1: "me", 2: "me"}
    assert column_by_key(warehouse.unscored_rows.read(), "row_id", "verdict") == {
        1: "no_vector",
        2: "no_family",
    }
