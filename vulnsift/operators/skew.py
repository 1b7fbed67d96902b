"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. The lookup tables
here come from an aggregation, so hot keys are salted instead. No broadcast hint is used, but Spark can still choose a
broadcast join when the lookup table is below its size threshold.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend
from vulnsift.functions.sql import lookup, is_in
from vulnsift.session import get_shuffle_partitions

# Maps each hot key value, which may be null, to its number of salt buckets.
HotKeys = Mapping[object, int]

# The maximum sketch size that approx_top_k allows.
_MAX_TRACKED_KEYS = 1_000_000


def find_hot_keys_from_counts(
    key_counts_df: DataFrame, key: str, n_rows: int
) -> HotKeys:
    """Find the hot keys of a table with ``n_rows`` rows, given its per-key counts in an ``n_rows`` column.

    A key is hot if its rows would fill more than half of an average shuffle partition. This bounds the collected
    result to fewer than two keys per partition, regardless of table size. Salt buckets are a quarter of that
    threshold, so the load stays balanced when several hash to the same partition.
    """
    hot_threshold = max(
        1, math.ceil(n_rows / (2 * get_shuffle_partitions(key_counts_df.sparkSession)))
    )
    hot_keys_df = key_counts_df.filter(f"n_rows > {hot_threshold}").select(
        key, "n_rows"
    )
    return {
        value: math.ceil(4 * row_count / hot_threshold)
        for value, row_count in hot_keys_df.collect()
    }


def find_hot_keys(df: DataFrame, key: str, n_rows: int | None = None) -> HotKeys:
    """Find the hot keys of ``df``, reading only the key column. Pass ``n_rows``, if known, to skip a count."""
    return find_hot_keys_from_counts(
        aggregate(df, key, n_rows="count(*)"),
        key,
        df.count() if n_rows is None else n_rows,
    )


def estimate_hot_keys(df: DataFrame, key: str) -> list:
    """Approximate the keys of `find_hot_keys` with a sketch, scanning the key column once without shuffling rows."""
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    n_tracked = min(4 * max_hot_keys, _MAX_TRACKED_KEYS)
    n_rows, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({key}, {n_tracked // 4}, {n_tracked})"
    ).first()
    return [
        value
        for value, row_count in top_keys
        if row_count > math.ceil(n_rows / max_hot_keys)
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    hot: HotKeys,
    spread_by: str,
) -> DataFrame:
    """Inner-, left- or semi-join ``df`` to a lookup table that has few rows per key, salting the hot keys.

    Rows whose first join key is hot are assigned to salt buckets by a hash of ``spread_by``, which keeps the salt
    deterministic across task retries. The lookup rows for that key are replicated to every bucket.
    """
    if not hot:
        return df.join(lookup_df, list(join_keys), how)
    non_null_hot_keys = {
        value: n_buckets for value, n_buckets in hot.items() if value is not None
    }
    bucket_count_expr = f"IF({is_in(join_keys[0], non_null_hot_keys)}, {lookup(join_keys[0], non_null_hot_keys)}, 1)"
    left_bucket_count_expr = (
        f"IF({join_keys[0]} IS NULL, {hot.get(None, 1)}, {bucket_count_expr})"
    )
    salted_df = extend(
        df, salt=f"int(pmod(xxhash64({spread_by}), {left_bucket_count_expr}))"
    )
    replicated_df = extend(
        lookup_df, salt=f"explode(sequence(0, {bucket_count_expr} - 1))"
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
