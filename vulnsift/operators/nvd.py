"""Flatten nested NVD entries into the NVD table and explode its nested lists."""

from pyspark.sql import DataFrame

from vulnsift.frames import (
    allow_duplicate_json_keys,
    aggregate,
    extend,
    with_columns_no_pushdown,
    first_per_key,
    project,
)
from vulnsift.functions.cvss.keys import CVSS_KEYS, split_cvss_keys
from vulnsift.functions.dates import parse_leading_date
from vulnsift.functions.decoding import transform_json
from vulnsift.functions.nested import find_by_field, map_from_entries_keep_last
from vulnsift.functions.sql import case_when, literal, matches, struct
from vulnsift.policy import DEFAULT_POLICY, Policy
from vulnsift.schemas import NVD_METRIC_LISTS

# Each run looks back this many days before the previous run to pick up late-arriving changes.
OVERLAP_DAYS = 2

_IS_REJECTED = matches("vuln_status", r"(?i)\Arejected\z")
_IS_PATCH_TAG = matches("tag", r"(?i)\Apatch\z")
_CONFIGURATIONS_SCHEMA = "ARRAY<STRUCT<nodes: ARRAY<STRUCT<cpeMatch: ARRAY<STRUCT<vulnerable: VARIANT, criteria: STRING>>>>>>"


def _get_metric_lists(policy: Policy) -> list[str]:
    return [
        name
        for name in NVD_METRIC_LISTS
        if not (policy.legacy and name == "cvssMetricV40")
    ]


def _has_metric(name: str) -> str:
    return f"arrays_overlap(metrics.{name}.type, array('Primary', 'Secondary'))"


def chosen_metric_expr(policy: Policy = DEFAULT_POLICY) -> str:
    """Return SQL selecting the first Primary (else Secondary) metric of an entry's latest available CVSS version."""
    metric_lists = ", ".join(f"metrics.{name}" for name in _get_metric_lists(policy))
    preferred_metric = f"coalesce({find_by_field('items', 'type', 'Primary')}, {find_by_field('items', 'type', 'Secondary')})"
    return f"get(array_compact(transform(array({metric_lists}), items -> {preferred_metric})), 0)"


def _chosen_list_expr(policy: Policy) -> str:
    return case_when(
        (_has_metric(name), literal(name)) for name in _get_metric_lists(policy)
    )


def _chosen_position_expr(policy: Policy) -> str:
    def position_expr(name: str) -> str:
        primary, secondary = (
            f"array_position(metrics.{name}.type, '{metric_type}')"
            for metric_type in ("Primary", "Secondary")
        )
        return f"int(IF({primary} > 0, {primary}, {secondary})) - 1"

    return case_when(
        (_has_metric(name), position_expr(name)) for name in _get_metric_lists(policy)
    )


def outcome_expr(policy: Policy = DEFAULT_POLICY) -> str:
    """Return SQL that evaluates to ``usable`` or the reason an entry is excluded from the NVD table."""
    return f"""CASE
        WHEN cve_id IS NULL OR cve_id = '' THEN 'no_id'
        WHEN {_IS_REJECTED} THEN 'rejected'
        WHEN {" OR ".join(map(_has_metric, _get_metric_lists(policy)))} THEN 'usable'
        ELSE 'unscored'
    END"""


def _has_patch_tag(tags: str) -> str:
    return f"(exists({tags}, tag -> {_IS_PATCH_TAG}) IS TRUE)"


def has_patch() -> str:
    """Return a predicate for entries with a reference tagged as a patch (case-insensitive)."""
    return f"(exists(refs.tags, tags -> {_has_patch_tag('tags')}) IS TRUE)"


def in_change_window() -> str:
    """Return a predicate for entries modified between the start of the overlap and the end of their run date."""
    return f"datediff(run_date, {parse_leading_date('last_modified')}) BETWEEN 0 AND {1 + OVERLAP_DAYS}"


def flatten_entries(entries: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one flat ``NVD_`` row per usable entry, with its source ``run_date`` and ``entry_id``."""
    usable = extend(
        entries.filter(f"{outcome_expr(policy)} = 'usable'"),
        cvss=f"{chosen_metric_expr(policy)}.cvssData",
    )
    url_entry = struct(key="ref.url", value="coalesce(ref.tags, array())")
    url_entries = f"transform(filter(coalesce(refs, array()), ref -> ref.url IS NOT NULL), ref -> {url_entry})"
    weaknesses = "flatten(array_compact(weaknesses.description))"
    return project(
        usable,
        "run_date",
        "entry_id",
        NVD_CVE_ID="cve_id",
        NVD_Source_Identifier="coalesce(source_identifier, '')",
        NVD_Date_Published="coalesce(published, '')",
        NVD_Date_Updated="coalesce(last_modified, '')",
        NVD_Vulnerability_Status="coalesce(vuln_status, '')",
        NVD_Description=f"coalesce({find_by_field('descriptions', 'lang', 'en')}.value, '')",
        NVD_Reference_Urls=map_from_entries_keep_last(url_entries),
        NVD_CPEs="coalesce(configurations, '[]')",
        NVD_CWEs=f"coalesce(transform({weaknesses}, item -> coalesce(item.value, '')), array())",
        NVD_Patch=has_patch(),
        NVD_has_reference="(array_size(refs.tags) > 0) IS TRUE",
        **{f"NVD_{key}": f"cvss.{key}" for key in (*CVSS_KEYS, "otherKeys")},
    )


def select_entry_metrics(
    entries: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each entry's outcome (see `outcome_expr`) and the metric chosen for scoring."""
    entry_metrics = project(
        extend(entries, metric=chosen_metric_expr(policy)),
        "entry_id",
        "cve_id",
        outcome=outcome_expr(policy),
        metric_key=_chosen_list_expr(policy),
        metric_type="metric.type",
        cvss_version="metric.cvssData.version",
        vector_string="metric.cvssData.vectorString",
    )
    return entry_metrics.distinct()


def with_extra_cvss_keys(
    report: DataFrame,
    entries: DataFrame,
    extras: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fill null ``NVD_otherKeys`` values from CVSS keys ingested separately from their entries.

    Uses the first row that matches the CVE's chosen metric and contains a JSON object. Duplicate keys keep their
    last value, values are cast to strings, and the entry's four typed keys are left unchanged.
    """
    metric_join_keys = dict(
        metric_key=_chosen_list_expr(policy),
        metric_position=_chosen_position_expr(policy),
    )
    chosen_metrics = project(
        entries, "entry_id", CVE_ID="cve_id", **metric_join_keys
    ).distinct()
    report_metrics = chosen_metrics.join(
        report.filter("entry_id IS NOT NULL"), ["CVE_ID", "entry_id"], "semi"
    )
    keys_expr = transform_json(
        "cvss_json",
        "MAP<STRING, STRING>",
        map_from_entries_keep_last("map_entries(value)"),
    )
    parsed = with_columns_no_pushdown(
        allow_duplicate_json_keys(extras).join(
            report_metrics, ["entry_id", *metric_join_keys]
        ),
        keys=keys_expr,
    )
    valid_extras = parsed.filter("keys IS NOT NULL").select(
        "CVE_ID", "extra_id", "keys"
    )
    deduplicated = first_per_key(valid_extras, ["CVE_ID"], "extra_id")
    joined = report.join(
        project(
            deduplicated, "CVE_ID", extra_keys=split_cvss_keys("keys")["otherKeys"]
        ),
        "CVE_ID",
        "left",
    )
    return project(
        joined,
        "* EXCEPT (NVD_otherKeys, extra_keys)",
        NVD_otherKeys="coalesce(NVD_otherKeys, extra_keys)",
    )


def select_changed_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct entries within their run's change window, with their ``modified_date``."""
    changed = entries.filter(in_change_window())
    return project(
        changed,
        "entry_id",
        "run_date",
        "cve_id",
        modified_date=parse_leading_date("last_modified"),
    ).distinct()


def summarise_reference_tags(entries: DataFrame) -> DataFrame:
    """Return, per entry and URL, the occurrence count, the last occurrence's tags, and whether any has a patch tag.

    Entries are deduplicated before their references are exploded, and the aggregation reuses that shuffle.
    """
    deduplicated = first_per_key(
        entries.select("entry_id", "cve_id", "refs").filter("size(refs) > 0"),
        ["entry_id"],
        "cve_id",
    )
    references = deduplicated.selectExpr(
        "entry_id", "cve_id", "posexplode(refs) AS (position, ref)"
    )
    reference_tags = project(
        references.filter("ref.url IS NOT NULL"),
        "* EXCEPT (ref)",
        url="ref.url",
        tags="coalesce(array_join(ref.tags, '|'), '')",
        is_patch=_has_patch_tag("ref.tags"),
    )
    return aggregate(
        reference_tags,
        "entry_id",
        "url",
        "cve_id",
        n_listed="int(count(*))",
        tags="max_by(tags, position)",
        patch_evidence="max(is_patch)",
    )


def explode_affected_products(catalogue: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``NVD_CPEs`` into one row per ``CVE_ID``, ``vendor`` and ``product``, with its ``n_criteria``.

    Expects one catalogue row per CVE. ``extra_columns`` are passed through to the output.
    """
    cpe_matches = "flatten(array_compact(flatten(array_compact(value.nodes)).cpeMatch))"
    vulnerable = f"filter({cpe_matches}, item -> to_json(item.vulnerable) = 'true' AND item.criteria LIKE 'cpe:2.3:%')"
    unescaped_colon = literal(r"(?<!\\):")
    cpe_fields = f"transform(array_distinct({vulnerable}.criteria), name -> split(name, {unescaped_colon}, 6))"
    catalogue = allow_duplicate_json_keys(catalogue)
    criteria = project(
        catalogue,
        "CVE_ID",
        *extra_columns,
        fields=f"explode({transform_json('NVD_CPEs', _CONFIGURATIONS_SCHEMA, cpe_fields)})",
    )
    products = project(
        criteria.filter("size(fields) >= 5"),
        "CVE_ID",
        *extra_columns,
        vendor="fields[3]",
        product="fields[4]",
    )
    return aggregate(
        products,
        "CVE_ID",
        "vendor",
        "product",
        *extra_columns,
        n_criteria="int(count(*))",
    )
