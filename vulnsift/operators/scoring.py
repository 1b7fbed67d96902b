"""Score tables of CVSS vectors. Scoring is a projection, so it needs no shuffle and supports streaming."""

from pyspark.sql import DataFrame

from vulnsift.frames import (
    aggregate,
    extend,
    with_columns_no_pushdown,
    first_per_key,
    project,
)
from vulnsift.functions.cvss import v2, v3, v4
from vulnsift.functions.cvss.severity import score, severity
from vulnsift.functions.cvss.vectors import (
    V4,
    CvssFamily,
    family_of,
    extract_metric,
    with_leading_slash,
    verdict,
    without_temporal_metrics,
)
from vulnsift.functions.sql import matches
from vulnsift.operators.temporal import (
    temporal_metrics_expr,
    with_temporal_vector,
    with_vector_used,
)
from vulnsift.policy import DEFAULT_POLICY, Policy

SCORE_COLUMNS = ("base_score", "base_severity", "temporal_score", "temporal_severity")


def first_submissions(rows: DataFrame) -> DataFrame:
    """Deduplicate rows submitted for scoring by ``cve_id``, keeping the smallest ``row_id``."""
    return first_per_key(rows.filter("cve_id != ''"), ["cve_id"], "row_id")


def _with_base_tenths(rows: DataFrame, vector: str, family: str) -> DataFrame:
    """Append ``cvss_verdict``, ``base_tenths`` and ``threat_tenths``, which holds a v4 vector's three scores.

    Reused subexpressions are stored in intermediate columns so that each vector is parsed only once.
    """
    components = with_leading_slash(vector)
    normalised = extend(
        rows,
        cvss_components=f"IF({family} = 4, {v4.with_modified_metrics(components)}, {components})",
    )
    parsed = extend(
        normalised,
        cvss_verdict=verdict(vector, family),
        v2_factors=f"IF({family} = 2, {v2.factors('cvss_components')}, NULL)",
        v3_factors=f"IF({family} = 3, {v3.factors('cvss_components')}, NULL)",
        v4_levels=f"IF({family} = 4, {v4.metric_levels('cvss_components')}, NULL)",
    )
    scored = extend(
        parsed,
        threat_tenths=f"IF({family} = 4 AND cvss_verdict = 'valid', {v4.tenths_by_threat('v4_levels')}, NULL)",
    )
    return project(
        scored,
        "* EXCEPT (cvss_components, v2_factors, v3_factors, v4_levels)",
        base_tenths=f"""CASE
            WHEN cvss_verdict != 'valid' THEN NULL
            WHEN {family} = 2 THEN {v2.base_tenths("v2_factors")}
            WHEN {family} = 3 THEN {v3.base_tenths("v3_factors")}
            ELSE threat_tenths[{v4.threat_level("cvss_components")}]
        END""",
    )


def _temporal_tenths_expr(metrics_column: str) -> str:
    """Return SQL for the temporal score in tenths, using the temporal metrics in ``metrics_column``."""
    components = with_leading_slash(metrics_column)
    return f"""CASE cvss_family
        WHEN 2 THEN {v2.temporal_tenths("base_tenths", components)}
        WHEN 3 THEN {v3.temporal_tenths("base_tenths", components)}
        ELSE threat_tenths[{v4.threat_level(components)}]
    END"""


def _build_score_columns(
    base_tenths: str, temporal_tenths: str, family: str
) -> dict[str, str]:
    return {
        "base_score": score(base_tenths),
        "base_severity": severity(base_tenths, family),
        "temporal_score": score(temporal_tenths),
        "temporal_severity": severity(temporal_tenths, family),
    }


def _temporal_verdict_expr(policy: Policy) -> str:
    """Return the verdict SQL. Legacy vectors are revalidated: published and appended temporal metrics may conflict."""
    legacy_verdict = f"IF(cvss_verdict = 'valid', {verdict('temporal_vector', 'cvss_family')}, cvss_verdict)"
    return legacy_verdict if policy.legacy else "cvss_verdict"


def rescore(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Re-score any table that has the scoring columns, preserving its rows and other columns.

    The scoring columns are the ten signals, ``NVD_`` + ``vectorString``, ``version``, ``Vulnerability_Status``,
    ``has_reference``, ``Patch``, and ``Mitre_`` + ``vectorString``, ``version``, ``Report_State``, ``References``.

    Appends the columns of `with_temporal_vector`, the `SCORE_COLUMNS`, and ``verdict``: ``valid``, or the reason the
    row has no temporal score. Base scores are computed from the vector; published scores are ignored.
    """
    base_scored = _with_base_tenths(
        with_temporal_vector(rows, policy), "cvss_vector_used", "cvss_family"
    )
    validated = extend(base_scored, temporal_verdict=_temporal_verdict_expr(policy))
    scored = with_columns_no_pushdown(
        validated,
        verdict="temporal_verdict",
        tenths_before="base_tenths",
        tenths_after=f"IF(temporal_verdict = 'valid', {_temporal_tenths_expr('exploit_maturity')}, NULL)",
    )
    return project(
        scored,
        "* EXCEPT (cvss_verdict, temporal_verdict, threat_tenths, base_tenths, tenths_before, tenths_after)",
        **_build_score_columns("tenths_before", "tenths_after", "cvss_family"),
    )


def find_unscored_rows(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows `rescore` would give no temporal score, with their ``verdict``, without computing scores."""
    validated = extend(
        with_temporal_vector(rows, policy),
        cvss_verdict=verdict("cvss_vector_used", "cvss_family"),
    )
    return (
        with_columns_no_pushdown(validated, verdict=_temporal_verdict_expr(policy))
        .filter("verdict != 'valid'")
        .drop("cvss_verdict")
    )


def score_scenarios(
    rows: DataFrame, policy: Policy = DEFAULT_POLICY, **maturity_levels: str
) -> DataFrame:
    """Score each row under several maturity levels, parsing its vector only once.

    Each level is an expression over the columns of `with_temporal_vector`. Its name becomes a column with the
    temporal score in tenths, null for rows that cannot be scored.
    """
    base_scored = _with_base_tenths(
        with_temporal_vector(rows, policy), "cvss_vector_used", "cvss_family"
    )
    with_levels = extend(
        base_scored,
        **{f"{name}_level": level for name, level in maturity_levels.items()},
    )
    with_metrics = extend(
        with_levels,
        **{
            f"{name}_metrics": temporal_metrics_expr(f"{name}_level")
            for name in maturity_levels
        },
    )
    return with_columns_no_pushdown(
        with_metrics,
        **{name: _temporal_tenths_expr(f"{name}_metrics") for name in maturity_levels},
    )


def with_base_score(
    rows: DataFrame, vector: str, version: str, prefix: str
) -> DataFrame:
    """Append ``<prefix>_family`` and ``<prefix>_tenths``, the base score of a published vector or null."""
    stripped = extend(
        rows,
        base_vector=without_temporal_metrics(vector),
        base_family=family_of(version),
    )
    output_columns = {
        f"{prefix}_family": "base_family",
        f"{prefix}_tenths": "base_tenths",
    }
    scored = with_columns_no_pushdown(
        _with_base_tenths(stripped, "base_vector", "base_family"), **output_columns
    )
    return scored.drop(
        "base_vector", "base_family", "cvss_verdict", "threat_tenths", "base_tenths"
    )


def audit_vectors(rows: DataFrame) -> DataFrame:
    """Append the ``family`` and ``verdict`` of the vector chosen for scoring, plus its main metrics if valid."""
    with_family = extend(with_vector_used(rows), family=family_of("cvss_version_used"))
    validated = extend(with_family, verdict=verdict("cvss_vector_used", "family"))
    with_components = extend(
        validated,
        components=f"IF(verdict = 'valid', {with_leading_slash('cvss_vector_used')}, NULL)",
    )

    def impact_expr(name: str) -> str:
        return f"IF(family = 4, {extract_metric('components', f'V{name}')}, {extract_metric('components', name)})"

    return project(
        with_components,
        "* EXCEPT (components)",
        attack_vector=extract_metric("components", "AV"),
        attack_complexity=extract_metric("components", "AC"),
        confidentiality=impact_expr("C"),
        integrity=impact_expr("I"),
        availability=impact_expr("A"),
    )


def count_published_vectors(rows: DataFrame) -> DataFrame:
    """Count the occurrences (``n_uses``) of each raw ``vector_string`` across the NVD and MITRE catalogues."""
    vectors = project(
        rows, vector_string="explode(array(NVD_vectorString, Mitre_vectorString))"
    )
    return aggregate(
        vectors.filter("vector_string != ''"), "vector_string", n_uses="count(*)"
    )


def _filter_valid_vectors(vectors: DataFrame, family: CvssFamily) -> DataFrame:
    """Keep rows whose ``vector_string`` is valid for ``family``. Only the cheap prefix filter is pushed down."""
    candidates = vectors.filter(matches("vector_string", family.prefix_pattern))
    validated = with_columns_no_pushdown(
        candidates, verdict=verdict("vector_string", str(family.number))
    )
    return extend(
        validated.filter("verdict = 'valid'"),
        components=with_leading_slash("vector_string"),
    )


def score_as_published(vectors: DataFrame, family: CvssFamily) -> DataFrame:
    """Score the valid v2 or v3 vectors in ``vector_string`` with their own temporal metrics; drop the others."""
    cvss_module = {2: v2, 3: v3}[family.number]
    parsed = extend(
        _filter_valid_vectors(vectors, family),
        factors=cvss_module.factors("components"),
    )
    base_scored = extend(parsed, base_tenths=cvss_module.base_tenths("factors"))
    scored = extend(
        base_scored,
        temporal_tenths=cvss_module.temporal_tenths("base_tenths", "components"),
    )
    return project(
        scored,
        *vectors.columns,
        **_build_score_columns("base_tenths", "temporal_tenths", str(family.number)),
    )


def score_threat_levels(vectors: DataFrame) -> DataFrame:
    """Score the valid v4 vectors in ``vector_string`` at all three threat levels; drop the others."""
    modified = extend(
        _filter_valid_vectors(vectors, V4),
        effective=v4.with_modified_metrics("components"),
    )
    scored = extend(
        extend(modified, levels=v4.metric_levels("effective")),
        tenths=v4.tenths_by_threat("levels"),
    )
    return project(
        scored,
        *vectors.columns,
        base_score=score("tenths[0]"),
        base_severity=severity("tenths[0]", "4"),
        poc_score=score("tenths[1]"),
        unreported_score=score("tenths[2]"),
    )
