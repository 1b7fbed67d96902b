"""CVSS v3.0 and v3.1 base and temporal scores, both computed with the v3.1 formulas."""

from vulnsift.functions.cvss.vectors import extract_metric, temporal_millionths, weight
from vulnsift.functions.sql import literal, struct

# Metric weights from the CVSS v3.1 standard. Temporal weights are percentages.
EXPLOITABILITY = {
    "AV": {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2},
    "AC": {"L": 0.77, "H": 0.44},
    "UI": {"N": 0.85, "R": 0.62},
}
PRIVILEGES_SCOPE_UNCHANGED = {"N": 0.85, "L": 0.62, "H": 0.27}
PRIVILEGES_SCOPE_CHANGED = {"N": 0.85, "L": 0.68, "H": 0.5}
IMPACT = {"H": 0.56, "L": 0.22, "N": 0.0}
TEMPORAL = {
    "E": {"U": 91, "P": 94, "F": 97, "H": 100},
    "RL": {"O": 95, "T": 96, "W": 97, "U": 100},
    "RC": {"U": 92, "R": 96, "C": 100},
}


def factors(components: str) -> str:
    """Build the struct used by `base_tenths`: scope change, impact subscore (ISS) and exploitability."""
    scope_changed = f"contains({components}, '/S:C')"
    privilege_weights = f"IF({scope_changed}, {literal(PRIVILEGES_SCOPE_CHANGED)}, {literal(PRIVILEGES_SCOPE_UNCHANGED)})"
    exploitability_product = " * ".join(
        weight(components, name, weights) for name, weights in EXPLOITABILITY.items()
    )
    impact_complement = " * ".join(
        f"(1D - {weight(components, name, IMPACT)})" for name in "CIA"
    )
    return struct(
        scope_changed=scope_changed,
        harm=f"1D - {impact_complement}",
        exploitability=f"8.22D * {exploitability_product} * element_at({privilege_weights}, {extract_metric(components, 'PR')})",
    )


def base_tenths(parts: str) -> str:
    """Compute the base score from a `factors` column, rounded to five decimals and then up to the next tenth."""
    iss = f"{parts}.harm"
    exploitability = f"{parts}.exploitability"
    changed_scope_score = f"1.08D * (7.52D * ({iss} - 0.029D) - 3.25D * pow({iss} - 0.02D, 15D) + {exploitability})"
    score = f"IF({parts}.scope_changed, {changed_scope_score}, 6.42D * {iss} + {exploitability})"
    return f"IF({iss} = 0D, 0, least(100, int((floor({score} * 100000D + 0.5D) + 9999) DIV 10000)))"


def temporal_tenths(base: str, components: str) -> str:
    """Multiply the base score by the vector's E, RL and RC weights, rounding up to the next tenth."""
    return f"int(({base} * {temporal_millionths(components, TEMPORAL)} + 999999) DIV 1000000)"
