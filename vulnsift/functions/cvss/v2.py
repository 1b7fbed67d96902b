"""CVSS v2 base and temporal scores."""

from vulnsift.functions.cvss.vectors import temporal_millionths, weight
from vulnsift.functions.sql import struct

# Metric weights from the CVSS v2 standard. Temporal weights are percentages.
EXPLOITABILITY = {
    "AV": {"L": 0.395, "A": 0.646, "N": 1.0},
    "AC": {"H": 0.35, "M": 0.61, "L": 0.71},
    "Au": {"M": 0.45, "S": 0.56, "N": 0.704},
}
IMPACT = {"N": 0.0, "P": 0.275, "C": 0.660}
TEMPORAL = {
    "E": {"U": 85, "POC": 90, "F": 95, "H": 100},
    "RL": {"OF": 87, "TF": 90, "W": 95, "U": 100},
    "RC": {"UC": 90, "UR": 95, "C": 100},
}


def factors(components: str) -> str:
    """Build the struct of impact and exploitability subscores used by `base_tenths`."""
    impact_complement = " * ".join(
        f"(1D - {weight(components, name, IMPACT)})" for name in "CIA"
    )
    exploitability_product = " * ".join(
        weight(components, name, weights) for name, weights in EXPLOITABILITY.items()
    )
    return struct(
        impact=f"10.41D * (1D - {impact_complement})",
        exploitability=f"20D * {exploitability_product}",
    )


def base_tenths(parts: str) -> str:
    """Compute the base score from a `factors` column, rounded to the nearest tenth."""
    score = f"(0.6D * {parts}.impact + 0.4D * {parts}.exploitability - 1.5D) * 1.176D"
    return f"IF({parts}.impact = 0D, 0, int(floor({score} * 10D + 0.5D)))"


def temporal_tenths(base: str, components: str) -> str:
    """Multiply the base score by the vector's E, RL and RC weights, rounding half up."""
    return f"int(({base} * {temporal_millionths(components, TEMPORAL)} + 500000) DIV 1000000)"
