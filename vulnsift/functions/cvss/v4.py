"""CVSS v4.0 scores.

The standard groups vectors into macrovectors by six equivalence classes, EQ1 to EQ6, and gives each macrovector a
maximum score. A vector's score is reduced from that maximum in proportion to its distance from the most severe vector
of each class. Within one macrovector the score is therefore linear in four sums of metric levels. The coefficients
are precomputed as integers, so Spark needs only one array lookup and a dot product per score.
"""

import json
from functools import cache
from itertools import product

from vulnsift.functions.cvss.vectors import weight
from vulnsift.functions.sql import case_when, struct

# Metric values from the CVSS v4.0 standard, most severe first. A value's level is its index.
LEVELS = {
    **dict(AV="NALP", AC="LH", AT="NP", PR="NLH", UI="NPA"),
    **dict.fromkeys(("VC", "VI", "VA"), "HLN"),
    **dict.fromkeys(("SC", "SI", "SA"), "SHLN"),
    **dict.fromkeys(("CR", "IR", "AR"), "HML"),
}
THREAT_LEVELS = "APU"

# Maximum scores from the standard, in tenths. A line's label is EQ1, EQ2 and EQ3, and its blocks are EQ4 = 0, 1, 2.
# Within a block, (EQ5, EQ6) is ordered 00, 01, 10, 11, 20, 21; with EQ3 = 2 only EQ6 = 1 exists.
TOP_SCORES = """
000: 100 99 98 95 95 92 | 100 96 93 87 91 81 | 93 90 89 80 81 68
001: 98 95 95 92 90 84 | 93 92 89 81 81 65 | 88 80 78 70 69 48
002: 92 82 72 | 79 69 50 | 69 55 27
010: 99 97 95 92 92 85 | 95 91 90 83 84 71 | 92 81 82 71 72 53
011: 95 93 92 85 85 73 | 92 82 80 72 70 59 | 84 70 71 52 50 30
012: 86 75 52 | 71 52 29 | 63 29 17
100: 98 95 94 87 91 81 | 94 89 86 74 77 64 | 87 75 74 63 63 49
101: 94 89 88 77 76 67 | 86 76 74 58 59 50 | 72 57 57 52 52 25
102: 83 70 54 | 65 58 26 | 53 21 13
110: 95 90 88 76 76 70 | 90 77 75 62 61 53 | 77 66 68 59 52 30
111: 89 78 76 67 62 58 | 74 59 57 57 47 23 | 61 52 57 29 24 16
112: 71 59 30 | 58 26 15 | 23 13 6
200: 93 87 86 72 75 58 | 86 74 74 61 56 34 | 70 54 52 40 40 22
201: 85 75 74 55 62 51 | 72 57 55 41 46 19 | 53 36 34 19 19 8
202: 64 51 20 | 47 21 11 | 24 9 4
210: 88 75 73 53 60 50 | 73 55 59 40 41 20 | 54 43 45 22 20 11
211: 75 55 58 45 40 21 | 61 51 48 18 20 9 | 46 18 17 7 8 2
212: 53 24 14 | 24 12 5 | 10 3 1
"""

# Maps each class value to the level sum of its most severe vector and the class depth in levels.
EQ1_SPAN = {0: (0, 1), 1: (1, 4), 2: (3, 5)}
EQ2_SPAN = {0: (0, 1), 1: (1, 2)}
EQ3_EQ6_SPAN = {
    (0, 0): (0, 7),
    (0, 1): (3, 6),
    (1, 0): (1, 8),
    (1, 1): (3, 8),
    (2, 1): (3, 10),
}
EQ4_SPAN = {0: (1, 6), 1: (3, 5), 2: (6, 4)}

_CLASS_SIZES = (
    3,
    2,
    3,
    3,
    2,
)  # EQ1 to EQ4 and EQ6; the threat class EQ5 is selected last.
_FIXED_POINT_SCALE = (
    840 * 60
)  # Divisible by every product of class depth and class count.


@cache
def top_scores() -> dict[tuple[int, ...], int]:
    """Return the maximum score, in tenths, of each macrovector ``(EQ1, ..., EQ6)``."""
    scores = {}
    for line in TOP_SCORES.strip().splitlines():
        label, scores_text = line.split(":")
        eq1, eq2, eq3 = map(int, label)
        remaining_classes = product(range(3), range(3), (1,) if eq3 == 2 else (0, 1))
        for classes, tenths in zip(
            remaining_classes, scores_text.replace("|", "").split(), strict=True
        ):
            scores[eq1, eq2, eq3, *classes] = int(tenths)
    return scores


def _coefficients(
    eq1: int, eq2: int, eq3: int, eq4: int, eq5: int, eq6: int
) -> list[int] | None:
    """Return the intercept and the slopes to subtract for the four level sums, in tenths times ``_FIXED_POINT_SCALE``."""
    macrovector = (eq1, eq2, eq3, eq4, eq5, eq6)
    scores = top_scores()
    if macrovector not in scores:
        return None
    max_score = scores[macrovector]

    def get_score_gap(*classes: int) -> int | None:
        lower_macrovectors = [
            tuple(value + (eq == target_eq) for eq, value in enumerate(macrovector, 1))
            for target_eq in classes
        ]
        return min(
            (
                max_score - scores[lower]
                for lower in lower_macrovectors
                if lower in scores
            ),
            default=None,
        )

    score_gaps = [
        get_score_gap(1),
        get_score_gap(2),
        get_score_gap(3, 6),
        get_score_gap(4),
    ]
    n_classes = sum(gap is not None for gap in [*score_gaps, get_score_gap(5)])
    spans = [EQ1_SPAN[eq1], EQ2_SPAN[eq2], EQ3_EQ6_SPAN[eq3, eq6], EQ4_SPAN[eq4]]
    slopes = [
        gap * _FIXED_POINT_SCALE // (depth * n_classes) if gap else 0
        for gap, (_, depth) in zip(score_gaps, spans)
    ]
    return [
        max_score * _FIXED_POINT_SCALE
        + sum(slope * start for slope, (start, _) in zip(slopes, spans)),
        *slopes,
    ]


@cache
def _coefficient_table() -> str:
    table = [
        [
            _coefficients(eq1, eq2, eq3, eq4, eq5, eq6)
            for eq5 in range(len(THREAT_LEVELS))
        ]
        for eq1, eq2, eq3, eq4, eq6 in product(*map(range, _CLASS_SIZES))
    ]
    return f"from_json('{json.dumps(table, separators=(',', ':'))}', 'ARRAY<ARRAY<ARRAY<INT>>>')"


def with_modified_metrics(components: str) -> str:
    """Append each defined modified metric under its base name so that it overrides the base value."""
    modified = f"regexp_replace({components}, '/(?!M[A-Z]+:[^X])[^/]*', '')"
    return f"IF(contains({components}, '/M'), concat({components}, replace({modified}, '/M', '/')), {components})"


def _level(components: str, name: str, values: str) -> str:
    """Return a metric's level, defaulting to the most severe if the metric is undefined."""
    return f"coalesce({weight(components, name, {value: level for level, value in enumerate(values)})}, 0)"


def metric_levels(components: str) -> str:
    """Build a struct of every metric's level from a `with_modified_metrics` column."""
    return struct(
        **{name: _level(components, name, values) for name, values in LEVELS.items()}
    )


def threat_level(components: str) -> str:
    """Return the index into `tenths_by_threat` for the vector's exploit maturity (E)."""
    return _level(components, "E", THREAT_LEVELS)


def tenths_by_threat(levels: str) -> str:
    """Compute an array of the scores for E:A, E:P and E:U from a `metric_levels` column."""
    av, ac, at, pr, ui, vc, vi, va, sc, si, sa, cr, ir, ar = (
        f"{levels}.{name}" for name in LEVELS
    )

    def classify(*conditions: str) -> str:
        return case_when(
            ((condition, str(value)) for value, condition in enumerate(conditions)),
            str(len(conditions)),
        )

    classes = [
        classify(
            f"greatest({av}, {pr}, {ui}) = 0",
            f"least({av}, {pr}, {ui}) = 0 AND {av} < 3",
        ),
        classify(f"greatest({ac}, {at}) = 0"),
        classify(f"greatest({vc}, {vi}) = 0", f"least({vc}, {vi}, {va}) = 0"),
        classify(f"least({si}, {sa}) = 0", f"least({sc}, {si}, {sa}) = 1"),
        classify(f"least({cr} + {vc}, {ir} + {vi}, {ar} + {va}) = 0"),
    ]
    index = "0"
    for size, value in zip(_CLASS_SIZES, classes):
        index = f"({index} * {size} + {value})"

    level_groups = [(av, pr, ui), (ac, at), (vc, vi, va, cr, ir, ar), (sc, si, sa)]
    distance = " + ".join(
        f"line[{i}] * ({' + '.join(terms)})" for i, terms in enumerate(level_groups, 1)
    )
    tenths = f"greatest(0, int((line[0] - ({distance}) + {_FIXED_POINT_SCALE // 2}) DIV {_FIXED_POINT_SCALE}))"
    no_impact = f"least({vc}, {vi}, {va}) = 2 AND least({sc}, {si}, {sa}) = 3"
    return f"IF({no_impact}, array(0, 0, 0), transform({_coefficient_table()}[{index}], line -> {tenths}))"
