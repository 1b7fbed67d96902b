"""Shared DataFrame transformations. Expressions are passed as SQL strings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnsift.functions.decoding import parse_json_file
from vulnsift.functions.sql import literal, inline_structs, struct


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in columns.items()]


def project(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` expressions, followed by the ``computed`` expressions aliased to their keyword names."""
    return rows.selectExpr(*kept, *_alias_expressions(computed))


def extend(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Append computed columns."""
    return project(rows, "*", **computed)


def with_columns_no_pushdown(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Append expensive columns and block predicate pushdown for filters on them.

    Catalyst pushes a filter below a projection by inlining the expression at every reference.
    The output of a single-row generator cannot be inlined, so it is evaluated once per row.
    """
    return rows.selectExpr("*", inline_structs([struct(**computed)]))


def aggregate(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(aggregates)))


def count_by_variant(
    rows: DataFrame, variants: Sequence[Mapping[str, object]], /, **conditions: str
) -> DataFrame:
    """Return one row per variant, even for empty input, with its fields and a row count for each condition.

    The columns of ``rows`` must have low combined cardinality, such as flags and severities. Rows are first counted
    per combination of values. Conditions run only on those aggregates and access each one as the struct ``kind``.
    """
    counts_df = aggregate(rows, *rows.columns, n_rows="count(*)")
    explode_variants = inline_structs(
        struct(**{name: literal(value) for name, value in variant.items()})
        for variant in variants
    )
    variants_df = project(counts_df, kinds="collect_list(struct(*))").selectExpr(
        "kinds", explode_variants
    )
    totals = {
        name: f"aggregate(kinds, 0L, (total, kind) -> total + IF({condition}, kind.n_rows, 0))"
        for name, condition in conditions.items()
    }
    return project(variants_df, "* EXCEPT (kinds)", **totals)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit in every map task before the shuffle, so no single task receives all rows of a hot key.
    """
    ranked_df = extend(
        rows,
        place=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})",
    )
    return ranked_df.filter(f"place <= {count}")


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire first row according to ``order``."""
    return top_per_key(rows, keys, order, 1).drop("place")


def allow_duplicate_json_keys(rows: DataFrame) -> DataFrame:
    """Configure the session's VARIANT parser to keep the last value of a duplicate key; return ``rows`` unchanged.

    JSON allows duplicate keys, but the parser rejects them by default and this setting is the only way to allow them.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    return rows


def parse_json_files(
    files_df: DataFrame, schema: str, result_expr: str = "value"
) -> DataFrame:
    """Parse binary ``content`` as JSON, appending ``file_status`` and, for valid files, ``result_expr`` as ``value``."""
    return allow_duplicate_json_keys(files_df).selectExpr(
        "*", inline_structs([parse_json_file("content", schema, result_expr)])
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals, such as report rows that must appear even without data."""
    return spark.range(0, 1, numPartitions=1).select()
