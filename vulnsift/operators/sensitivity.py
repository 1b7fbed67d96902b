"""Sensitivity analysis of the scores to the choice of policy, sources and threshold.

Each analysis scores a CVE at most twice, in a single pass, and derives all its variants from those scores. None
rescans its input or explodes it into more rows.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, project, count_by_variant
from vulnsift.functions.cvss.severity import is_urgent, or_unscored, severity
from vulnsift.functions.sql import case_when
from vulnsift.operators import epss
from vulnsift.operators.scoring import rescore, score_scenarios
from vulnsift.operators.temporal import maturity_by_count, maturity_by_rules
from vulnsift.policy import KNOWN_EXPLOITED_SIGNALS, SIGNALS, Policy

_BITS = {signal: 1 << position for position, signal in enumerate(SIGNALS)}
_SIGNAL_BITS = " + ".join(f"{signal} * {bit}" for signal, bit in _BITS.items())


def count_severity_transitions(df: DataFrame) -> DataFrame:
    """Count CVEs by CVSS family, base severity and temporal severity, with each group's share and mean score drop."""
    transitions_df = aggregate(
        extend(rescore(df).filter("verdict = 'valid'"), family="cvss_family"),
        "family",
        "base_severity",
        "temporal_severity",
        n_cves="count(*)",
        mean_drop="avg(rint((base_score - temporal_score) * 10)) / 10",
    )
    share_expr = "n_cves / sum(n_cves) OVER (PARTITION BY family, base_severity)"
    return project(
        transitions_df, "* EXCEPT (mean_drop)", share=share_expr, mean_drop="mean_drop"
    )


def compare_maturity_policies(df: DataFrame) -> DataFrame:
    """Cross-tabulate temporal severities under the count-based and rule-based maturity policies."""
    scored_df = score_scenarios(
        df,
        by_count=maturity_by_count("Sum_of_Flagging_Sources"),
        by_rules=maturity_by_rules(),
    )
    severities_df = extend(
        scored_df.filter("by_count IS NOT NULL"),
        count_severity=severity("by_count", "cvss_family"),
        rules_severity=severity("by_rules", "cvss_family"),
    )
    return aggregate(
        severities_df,
        "count_severity",
        "rules_severity",
        n_cves="count(*)",
        n_rules_higher="count_if(by_rules > by_count)",
        n_rules_lower="count_if(by_rules < by_count)",
    )


def compare_legacy_policy(df: DataFrame) -> DataFrame:
    """Cross-tabulate temporal severities under the legacy and current policies, including unscored CVEs."""
    legacy_df = extend(
        rescore(df, Policy(legacy=True)),
        legacy_score="temporal_score",
        legacy_severity=or_unscored("temporal_severity"),
    )
    return aggregate(
        extend(rescore(legacy_df), current_severity=or_unscored("temporal_severity")),
        "legacy_severity",
        "current_severity",
        n_cves="count(*)",
        n_raised="count_if(temporal_score > legacy_score)",
        n_lowered="count_if(temporal_score < legacy_score)",
    )


def compute_signal_ablation(df: DataFrame) -> DataFrame:
    """For each signal, count the CVEs it flags, those only it flags, and those whose score or severity drops without it.

    Signals are equally weighted, so a single score computed with one fewer signal covers all ten ablations.
    """
    scored_df = score_scenarios(
        df,
        as_given=maturity_by_count("Sum_of_Flagging_Sources"),
        one_fewer=maturity_by_count("Sum_of_Flagging_Sources - 1"),
    )
    effects_df = project(
        scored_df,
        signals=_SIGNAL_BITS,
        score_falls="one_fewer < as_given",
        band_falls=f"{severity('one_fewer', 'cvss_family')} != {severity('as_given', 'cvss_family')}",
    )
    has_signal = "kind.signals & bit > 0"
    counts_df = count_by_variant(
        effects_df,
        [dict(signal_name=name.lower(), bit=bit) for name, bit in _BITS.items()],
        n_on=has_signal,
        n_alone="kind.signals = bit",
        n_score_lowered=f"{has_signal} AND kind.score_falls",
        n_severity_lowered=f"{has_signal} AND kind.band_falls",
    )
    return counts_df.drop("bit")


def compute_signal_overlap(enriched_df: DataFrame) -> DataFrame:
    """For each of the 45 signal pairs, count the CVEs with each signal and with both, and compute the Jaccard index."""
    pairs = [
        dict(signal_a=first, signal_b=second, bit_a=_BITS[first], bit_b=_BITS[second])
        for first, second in combinations(sorted(SIGNALS), 2)
    ]
    has_a = "kind.signals & bit_a > 0"
    has_b = "kind.signals & bit_b > 0"
    counts_df = count_by_variant(
        project(enriched_df, signals=_SIGNAL_BITS),
        pairs,
        n_a=has_a,
        n_b=has_b,
        n_both=f"{has_a} AND {has_b}",
    )
    return project(
        counts_df,
        "* EXCEPT (bit_a, bit_b)",
        jaccard="try_divide(n_both, n_a + n_b - n_both)",
    )


def sweep_thresholds(
    enriched_df: DataFrame, threshold_pcts: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """For each EPSS threshold, count the flagged CVEs, the critical and high severities, and the changed scores.

    The threshold affects only the EPSS signal, so each CVE is scored once with that signal off and once with it on.
    """
    n_other_signals = "Sum_of_Flagging_Sources - EPSS_Above_Threshold"
    scored_df = score_scenarios(
        enriched_df,
        when_off=maturity_by_count(n_other_signals),
        when_on=maturity_by_count(f"{n_other_signals} + 1"),
    )
    threshold_cases = [
        (epss.above("EPSS", pct / 100), str(pct))
        for pct in sorted(threshold_pcts, reverse=True)
    ]
    outcomes_df = project(
        scored_df,
        "KEV",
        reaches=case_when(threshold_cases, otherwise="-1"),
        is_on_now="EPSS_Above_Threshold = 1",
        score_differs="when_off != when_on",
        band_off=severity("when_off", "cvss_family"),
        band_on=severity("when_on", "cvss_family"),
    )
    is_flagged = "(kind.reaches >= threshold_pct)"
    severity_expr = f"IF({is_flagged}, kind.band_on, kind.band_off)"
    return count_by_variant(
        outcomes_df,
        [dict(threshold_pct=pct) for pct in threshold_pcts],
        n_flagged=is_flagged,
        n_flagged_kev=f"{is_flagged} AND kind.KEV = 1",
        n_critical=f"{severity_expr} = 'CRITICAL'",
        n_high=f"{severity_expr} = 'HIGH'",
        n_score_changed=f"{is_flagged} != kind.is_on_now AND kind.score_differs",
    )


def compute_triage_coverage(enriched_df: DataFrame) -> DataFrame:
    """For each triage strategy, count the scored CVEs it selects and how many of those are known to be exploited.

    ``coverage`` is recall (the share of known-exploited CVEs selected), and ``efficiency`` is precision (their share of
    the selection). Temporal scores exclude the known-exploited signals to avoid label leakage.
    """
    maturity_without_kev = maturity_by_count(
        " - ".join(["Sum_of_Flagging_Sources", *KNOWN_EXPLOITED_SIGNALS])
    )
    selections_df = project(
        score_scenarios(enriched_df, blind_tenths=maturity_without_kev).filter(
            "blind_tenths IS NOT NULL"
        ),
        is_exploited="KEV = 1",
        by_base=is_urgent(severity("base_tenths", "cvss_family")),
        by_temporal=is_urgent(severity("blind_tenths", "cvss_family")),
        by_probability="EPSS_Above_Threshold = 1",
    )
    strategies = {
        "base_severity": "kind.by_base",
        "temporal_severity": "kind.by_temporal",
        "probability": "kind.by_probability",
        "temporal_severity_or_probability": "kind.by_temporal OR kind.by_probability",
    }
    is_selected = case_when(
        (f"strategy = '{name}'", condition) for name, condition in strategies.items()
    )
    counts_df = count_by_variant(
        selections_df,
        [dict(strategy=name) for name in strategies],
        n_picked=is_selected,
        n_caught=f"{is_selected} AND kind.is_exploited",
        n_exploited="kind.is_exploited",
    )
    return extend(
        counts_df,
        coverage="try_divide(n_caught, n_exploited)",
        efficiency="try_divide(n_caught, n_picked)",
    )
