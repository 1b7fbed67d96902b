"""Global ranking without a single-partition sort."""

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, project
from vulnsift.functions.sql import lookup
from vulnsift.operators.skew import find_hot_keys, salted_join
from vulnsift.session import checkpoint


def with_global_rank(rows: DataFrame, *count_columns: str, spread_by: str) -> DataFrame:
    """Append ``place``, the rank by ``count_columns`` in descending order. Ties share a rank.

    Only the histogram of the counts is sorted, partitioned by the bit length of the first count. There are at most
    63 such buckets, so their rank offsets are inlined in the query plan as literals.
    """
    checkpointed = checkpoint(rows)
    histogram = extend(
        aggregate(checkpointed, *count_columns, n_rows="count(*)"),
        magnitude=f"length(bin({count_columns[0]}))",
    )
    bucket_sizes = dict(
        aggregate(histogram, "magnitude", n_rows="sum(n_rows)").collect()
    )
    bucket_offsets = {
        magnitude: sum(
            size for other, size in bucket_sizes.items() if other > magnitude
        )
        for magnitude in bucket_sizes
    }

    order_by = ", ".join(f"{name} DESC" for name in count_columns)
    offset_in_bucket = f"sum(n_rows) OVER (PARTITION BY magnitude ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - n_rows"
    ranks = project(
        histogram,
        *count_columns,
        place=f"{offset_in_bucket} + {lookup('magnitude', bucket_offsets)} + 1",
    )
    hot_keys = find_hot_keys(
        checkpointed, count_columns[0], n_rows=sum(bucket_sizes.values())
    )
    return salted_join(
        checkpointed, ranks, count_columns, "inner", hot=hot_keys, spread_by=spread_by
    ).select(*rows.columns, "place")
