"""Flatten the publishers' CVSS objects into one column per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate
from vulnsift.functions.cvss.keys import CVSS_KEYS
from vulnsift.functions.sql import literal, struct


@dataclass(frozen=True)
class WideTable:
    """The result of `widen`.

    Attributes:
        rows: The DataFrame with one column per CVSS key and the map columns dropped.
        cvss_columns: Maps each CVSS column that has a non-null value to its name in ``rows``. Spark column names
            are case-insensitive, so a name that differs from another only in case gets a numeric suffix.
    """

    rows: DataFrame
    cvss_columns: dict[str, str]


def _collect_populated_keys(
    df: DataFrame, prefixes: Sequence[str]
) -> list[tuple[str, str]]:
    """Collect the ``(prefix, key)`` pairs that are non-null in any row. The driver needs them to build the schema.

    Among keys that differ only in case, the most frequent sorts first so that it keeps its unsuffixed name.
    """
    pair_arrays = []
    for prefix in prefixes:
        typed_keys = ", ".join(
            f"IF({prefix}{key} IS NULL, NULL, '{key}')" for key in CVSS_KEYS
        )
        other_keys = f"map_keys(map_filter({prefix}otherKeys, (key, value) -> value IS NOT NULL))"
        all_keys = f"concat(array({typed_keys}), coalesce({other_keys}, array()))"
        pair_arrays.append(
            f"transform({all_keys}, key -> {struct(prefix=literal(prefix), key='key')})"
        )
    pairs_df = df.selectExpr(f"inline(concat({', '.join(pair_arrays)}))").filter(
        "key IS NOT NULL"
    )
    key_counts = aggregate(pairs_df, "prefix", "key", n_rows="count(*)").collect()
    key_counts.sort(
        key=lambda row: (
            row.prefix,
            not row.key.startswith(row.prefix),
            row.key.lower(),
            -row.n_rows,
            row.key,
        )
    )
    return [(row.prefix, row.key) for row in key_counts]


def widen(df: DataFrame, *prefixes: str) -> WideTable:
    """Expand the ``<prefix>otherKeys`` maps into one column per key, adding the prefix if the key lacks it."""
    source_exprs: dict[str, list[str]] = {}
    for prefix, key in _collect_populated_keys(df, prefixes):
        expr = (
            f"{prefix}{key}"
            if key in CVSS_KEYS
            else f"{prefix}otherKeys[{literal(key)}]"
        )
        source_exprs.setdefault(
            key if key.startswith(prefix) else prefix + key, []
        ).append(expr)

    typed_columns = {prefix + key for prefix in prefixes for key in CVSS_KEYS}
    columns = {
        name: name
        for name in df.columns
        if name not in {f"{prefix}otherKeys" for prefix in prefixes}
    }
    output_names = {}
    used_names = {name.lower() for name in columns}
    for name, exprs in source_exprs.items():
        output_name, suffixes = name, count(2)
        while output_name not in typed_columns and output_name.lower() in used_names:
            output_name = f"{name}_{next(suffixes)}"
        string_casts = ", ".join(f"string({expr})" for expr in exprs)
        columns[output_name] = (
            exprs[0] if len(exprs) == 1 else f"coalesce({string_casts})"
        )
        output_names[name] = output_name
        used_names.add(output_name.lower())
    return WideTable(df.selectExpr(*columns.values()).toDF(*columns), output_names)
