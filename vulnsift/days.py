"""Helpers for tables of daily snapshots.

The available dates are the only data collected before a query runs. There is at most one per calendar day, so
date logic runs in plain Python on the driver and its results are embedded in the plan as literals.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from vulnsift.frames import (
    aggregate,
    extend,
    with_columns_no_pushdown,
    first_per_key,
    single_row_df,
    project,
)
from vulnsift.functions.sql import literal, lookup, is_in, inline_structs, struct
from vulnsift.session import get_shuffle_partitions


def dates_between(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def distinct_days(df: DataFrame, column: str, day: str | None = None) -> list[date]:
    """Collect sorted non-null dates from a column's distinct values, optionally parsed by the expression ``day``."""
    days_df = with_columns_no_pushdown(
        df.select(column).distinct(), day=day or column
    ).filter("day IS NOT NULL")
    return sorted(row.day for row in days_df.collect())


def create_days_df(
    spark: SparkSession, days: Sequence[date], output_col: str
) -> DataFrame:
    """Create a DataFrame with one row per date."""
    return single_row_df(spark).selectExpr(
        f"explode(CAST({literal(list(days))} AS ARRAY<DATE>)) AS {output_col}"
    )


def group_days_by_source(
    days: Iterable[date], get_source_day: Callable[[date], date | None]
) -> dict[date, list[date]]:
    """Group target dates by the date of their source data, skipping those with no source."""
    targets_by_source = {}
    for day in days:
        if source := get_source_day(day):
            targets_by_source.setdefault(source, []).append(day)
    return targets_by_source


def _target_days_sql(day: str, targets_by_source: Mapping[date, Sequence[date]]) -> str:
    return f"CAST({lookup(day, {source: list(targets) for source, targets in targets_by_source.items()})} AS ARRAY<DATE>)"


def with_target_days(
    df: DataFrame,
    day: str,
    targets_by_source: Mapping[date, Sequence[date]],
    output_col: str,
) -> DataFrame:
    """Add the target dates for each row's ``day`` as the array ``output_col``, dropping unmapped rows."""
    return df.filter(is_in(day, targets_by_source)).selectExpr(
        "*", f"{_target_days_sql(day, targets_by_source)} AS {output_col}"
    )


def explode_target_days(
    df: DataFrame,
    day: str,
    targets_by_source: Mapping[date, Sequence[date]],
    output_col: str,
) -> DataFrame:
    """Explode the target dates for each row's ``day`` into ``output_col``, dropping unmapped rows."""
    return df.filter(is_in(day, targets_by_source)).selectExpr(
        "*", f"explode({_target_days_sql(day, targets_by_source)}) AS {output_col}"
    )


def previous_day(day: str, days: Sequence[date]) -> str:
    """Return SQL for the date preceding ``day`` in the sorted ``days``, or null for the first date."""
    return f"CAST({lookup(day, {later: earlier for earlier, later in pairwise(days)})} AS DATE)"


def _compare_with_window(df: DataFrame, day: str, key: str, next_day: str) -> DataFrame:
    """Compare consecutive days using a window per key, adding a deletion row if the key is absent on the next day."""
    # These rows compress so well that partitions coalesced by shuffle size would be expensive to sort.
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    daily_df = extend(
        first_per_key(repartitioned_df, [key, day], "position NULLS LAST"),
        next_day=next_day,
    )
    window = f"OVER (PARTITION BY {key} ORDER BY {day})"
    windowed_df = extend(
        daily_df,
        earlier=f"IF(lag(next_day) {window} = {day}, lag(value) {window}, NULL)",
        gone_on=f"IF(lead({day}) {window} = next_day, NULL, next_day)",
    )
    current_row = struct(**{day: day}, old="earlier", new="value")
    deletion_row = struct(**{day: "gone_on"}, old="value", new="NULL")
    return project(
        windowed_df, key, inline_structs([current_row, deletion_row])
    ).select(day, key, "old", "new")


def compare_with_previous(
    df: DataFrame,
    days: Sequence[date],
    *,
    day: str,
    key: str,
    value: str,
    order: str = "0",
    few_repeats: bool = False,
) -> DataFrame:
    """Return each key's values on consecutive ``days`` as ``old`` and ``new``, null where the key is absent.

    Each row is emitted for both its own day and the next, so a single aggregation replaces a self-join. Rows are
    deduplicated per key and day, keeping the lowest ``order``. No rows are returned for the first day.

    Args:
        few_repeats: Shuffle each row only once, by key, halving the number of shuffled rows. The result is the same
            for rows within ``days``, but duplicates per key and day are not reduced before the shuffle.
    """
    next_day = f"CAST({lookup(day, dict(pairwise(days)))} AS DATE)"
    after_first_day = f"{day} > {literal(min(days, default=None))}"
    if few_repeats:
        values_df = project(
            df, key, day, value=f"IF(({order}) IS NULL, NULL, {value})", position=order
        )
        return _compare_with_window(values_df, day, key, next_day).filter(
            after_first_day
        )
    explode_days = inline_structs(
        [struct(**{day: day}, is_new="true"), struct(**{day: next_day}, is_new="false")]
    )
    exploded_df = project(df, key, explode_days, value=value, position=order).filter(
        after_first_day
    )
    return aggregate(
        exploded_df,
        day,
        key,
        old="min_by(value, IF(is_new, NULL, position))",
        new="min_by(value, IF(is_new, position, NULL))",
    )
