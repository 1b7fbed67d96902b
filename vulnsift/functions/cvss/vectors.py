"""CVSS vector grammar: the metrics defined by each version family, and SQL expressions to validate and parse vectors."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from vulnsift.functions.sql import case_when, let, literal, lookup, matches


@dataclass(frozen=True)
class CvssFamily:
    """A major CVSS version. Metrics are listed in specification order, with allowed values separated by ``|``."""

    number: int
    versions: tuple[str, ...]
    prefixes: tuple[str, ...]
    base: dict[str, str]
    optional: dict[str, str]

    @property
    def components(self) -> list[str]:
        """All valid ``metric:value`` pairs for this family."""
        metrics = self.base | self.optional
        return [
            f"{name}:{value}"
            for name, values in metrics.items()
            for value in values.split("|")
        ]

    @property
    def prefix_pattern(self) -> str:
        """Regex matching the start of a vector of this family."""
        return (
            rf"\A(?:{'|'.join(map(re.escape, self.prefixes))})"
            if self.prefixes
            else r"\A(?!CVSS:)"
        )

    @property
    def standard_order_pattern(self) -> str:
        """Regex matching valid vectors whose metrics are in specification order, which is nearly always the case."""
        base = "/".join(f"{name}:(?:{values})" for name, values in self.base.items())
        optional = "".join(
            f"(?:/{name}:(?:{values}))?" for name, values in self.optional.items()
        )
        return rf"{self.prefix_pattern}{base}(?:\z|{optional}\z)"


def _modified_metrics(base: dict[str, str]) -> dict[str, str]:
    return {f"M{name}": f"{values}|X" for name, values in base.items()}


_V3_BASE = dict(
    AV="N|A|L|P",
    AC="L|H",
    PR="N|L|H",
    UI="N|R",
    S="U|C",
    C="H|L|N",
    I="H|L|N",
    A="H|L|N",
)
_V4_BASE = {
    **dict(AV="N|A|L|P", AC="L|H", AT="N|P", PR="N|L|H", UI="N|P|A"),
    **dict.fromkeys(("VC", "VI", "VA", "SC", "SI", "SA"), "H|L|N"),
}
_REQUIREMENTS = dict.fromkeys(("CR", "IR", "AR"), "L|M|H|X")

V2 = CvssFamily(
    number=2,
    versions=("2", "2.0"),
    prefixes=(),
    base=dict(AV="L|A|N", AC="H|M|L", Au="M|S|N", C="N|P|C", I="N|P|C", A="N|P|C"),
    optional={
        **dict(
            E="U|POC|F|H|ND",
            RL="OF|TF|W|U|ND",
            RC="UC|UR|C|ND",
            CDP="N|L|LM|MH|H|ND",
            TD="N|L|M|H|ND",
        ),
        **dict.fromkeys(("CR", "IR", "AR"), "L|M|H|ND"),
    },
)
V3 = CvssFamily(
    number=3,
    versions=("3", "3.0", "3.1"),
    prefixes=("CVSS:3.0/", "CVSS:3.1/"),
    base=_V3_BASE,
    optional={
        **dict(E="U|P|F|H|X", RL="O|T|W|U|X", RC="U|R|C|X"),
        **_REQUIREMENTS,
        **_modified_metrics(_V3_BASE),
    },
)
V4 = CvssFamily(
    number=4,
    versions=("4", "4.0"),
    prefixes=("CVSS:4.0/",),
    base=_V4_BASE,
    optional={
        "E": "A|P|U|X",
        **_REQUIREMENTS,
        **_modified_metrics(_V4_BASE | dict(SI="S|H|L|N", SA="S|H|L|N")),
        **dict(
            S="N|P|X",
            AU="N|Y|X",
            R="A|U|I|X",
            V="D|C|X",
            RE="L|M|H|X",
            U="Clear|Green|Amber|Red|X",
        ),
    },
)
FAMILIES = (V2, V3, V4)

_PREFIX_LENGTH = len("CVSS:3.1/")


def family_of(version: str) -> str:
    """Map a version string such as ``3.1`` to its family number (2, 3 or 4), or null if it is unrecognised."""
    return lookup(
        version,
        {label: family.number for family in FAMILIES for label in family.versions},
    )


def by_family(family: str, build_expr: Callable[[CvssFamily], str]) -> str:
    """Build a CASE expression that dispatches on the row's CVSS family."""
    return case_when(
        (f"{family} = {spec.number}", build_expr(spec)) for spec in FAMILIES
    )


def verdict(vector: str, family: str) -> str:
    """Validate a vector against its family, returning ``valid`` or the first validation error."""
    components = f"split(IF({family} = 2, {vector}, substr({vector}, {_PREFIX_LENGTH + 1})), '/')"
    allowed = by_family(
        family, lambda spec: f"split({literal('/'.join(spec.components))}, '/')"
    )
    required = by_family(
        family, lambda spec: f"split({literal('/'.join(spec.base))}, '/')"
    )
    component_status = f"""CASE
        WHEN size(array_except(pieces, {allowed})) > 0 THEN 'bad_component'
        WHEN size(array_distinct(names)) < size(names) THEN 'repeated_metric'
        WHEN size(array_except({required}, names)) > 0 THEN 'missing_metric'
        ELSE 'valid'
    END"""
    metric_names = "transform(pieces, piece -> substring_index(piece, ':', 1))"
    return f"""CASE
        WHEN {vector} IS NULL OR {vector} = '' THEN 'no_vector'
        WHEN {family} IS NULL THEN 'no_family'
        WHEN {by_family(family, lambda spec: matches(vector, spec.standard_order_pattern))} THEN 'valid'
        WHEN NOT {by_family(family, lambda spec: matches(vector, spec.prefix_pattern))} THEN 'bad_prefix'
        ELSE {let("pieces", components, let("names", metric_names, component_status))}
    END"""


def without_temporal_metrics(vector: str) -> str:
    """Remove the temporal metrics (E, RL and RC) from a vector."""
    return f"substr(regexp_replace({with_leading_slash(vector)}, '/(?:E|RL|RC):[^/]*', ''), 2)"


def with_leading_slash(vector: str) -> str:
    """Prepend a slash to a vector, producing the format that `extract_metric` expects."""
    return f"concat('/', {vector})"


def extract_metric(components: str, name: str) -> str:
    """Extract a metric's value code from `with_leading_slash` output: the last if duplicated, ``''`` if missing."""
    return f"substring_index(substring_index({components}, '/{name}:', -1), '/', 1)"


def weight(components: str, name: str, weights: Mapping[str, float]) -> str:
    """Look up the numeric weight of a metric's value, or return null if it has none."""
    return lookup(extract_metric(components, name), weights)


def temporal_millionths(
    components: str, percentages: Mapping[str, Mapping[str, int]]
) -> str:
    """Multiply the E, RL and RC percentages. Missing or undefined metrics default to 100."""
    return " * ".join(
        f"coalesce({weight(components, name, weights)}, 100)"
        for name, weights in percentages.items()
    )
