"""Exact top-k inner product search using distributed histogram selection.

Every query is scored against every candidate, but only histogram counts are shuffled, not the scores. Each pass
merges the per-task histograms and narrows the range containing each query's k-th score by a factor of 256. A final
pass selects and ranks the rows that meet the cutoff, at most 2k per query. Two or three passes are typical; large
numbers of ties require a few more.
"""

import math
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, extend, project, top_per_key
from vulnsift.llm.columns import lend
from vulnsift.llm.tasks.histograms import BIN_BITS, QueryBlock
from vulnsift.session import checkpoint, new_scratch_dir
from vulnsift.sources.storage import Folder

_RESULT = "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
_SQUARED_LENGTH = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize ``(vec_id, embedding)`` to ``(vec_id, vector)``, mapping each component ``x`` to ``floor(scale * x)``.

    Rows are dropped if the id or embedding is null, if a component is null or non-finite, or if the vector's L2 norm
    is 2**31 or more, since its scores could overflow 64 bits.
    """
    component_expr = (
        f"IF(abs({scale} * double(x)) < {2**31}, floor({scale} * double(x)), NULL)"
    )
    vectors = project(
        embeddings,
        vec_id="bigint(vec_id)",
        vector=f"transform(embedding, x -> {component_expr})",
    )
    return vectors.filter(f"vec_id IS NOT NULL AND {_SQUARED_LENGTH} < {2**62}")


def _search_block(block: QueryBlock, candidates: DataFrame, location: str) -> None:
    """Write a query block's top-k results. Each pass releases its broadcast to keep memory bounded across blocks."""

    def map_candidates(func: Callable, block_bc: Broadcast, schema: str) -> DataFrame:
        return candidates.mapInArrow(
            lambda batches: func(block_bc.value, batches), schema
        )

    while len(block.open):
        with lend(candidates.sparkSession, block) as block_bc:
            counts = map_candidates(
                QueryBlock.count,
                block_bc,
                "query BIGINT, needed BIGINT, bin BIGINT, n_rows BIGINT",
            )
            histograms = extend(
                aggregate(counts, "query", "needed", "bin", n_inside="sum(n_rows)"),
                n_ahead="sum(n_inside) OVER (PARTITION BY query ORDER BY bin) - n_inside",
            )
            kth_bins = histograms.filter(
                "n_ahead < needed AND needed <= n_ahead + n_inside"
            ).toArrow()
        block.narrow(
            *(
                kth_bins[name].to_numpy()
                for name in ("query", "bin", "n_ahead", "n_inside")
            )
        )

    with lend(candidates.sparkSession, block) as block_bc:
        selected = map_candidates(
            QueryBlock.select,
            block_bc,
            "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT",
        )
        ranked = top_per_key(selected, ["query"], "score DESC, vec_id", block.k)
        ranked.selectExpr("query_id", "place AS rank", "vec_id", "score").write.parquet(
            location
        )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs must be in the format produced by `quantize`; other columns are ignored. Ranks start at 1, and ties are
    broken by ascending id. Candidates with the same id as the query are excluded. Duplicate candidates are ranked
    separately, and duplicate queries each get their own results. Shorter vectors are treated as zero-padded. Either
    input may be empty.

    Args:
        block_bytes: Approximate memory budget for the vectors and histograms of each broadcast query block.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    candidates = checkpoint(candidates.select("vec_id", "vector"))
    queries = checkpoint(
        project(queries, "vec_id", "vector", serial="monotonically_increasing_id()")
    )
    bounds = candidates.selectExpr(
        f"sqrt(max({_SQUARED_LENGTH}))", "min(vec_id)", "max(vec_id)"
    ).first()
    (n_bytes,) = queries.selectExpr(
        f"8 * count(*) * (max(size(vector)) + {1 << BIN_BITS})"
    ).first()
    if n_bytes is None or None in tuple(bounds):
        return spark.createDataFrame([], _RESULT)

    folder = Folder(spark, new_scratch_dir(spark, "top-k"))
    n_blocks = math.ceil(n_bytes / block_bytes)
    partitioned_queries = extend(
        queries, block=f"pmod(xxhash64(serial), {n_blocks})"
    ).repartition("block")
    partitioned_queries.write.partitionBy("block").parquet(folder / "queries")
    for block_index, block_path in enumerate(folder.find("queries/block=*")):
        block_queries = (
            spark.read.schema(queries.schema).parquet(folder / block_path).toArrow()
        )
        _search_block(
            QueryBlock(block_queries, k, *bounds),
            candidates,
            folder / f"found/{block_index}",
        )
    return (
        spark.read.schema(_RESULT)
        .option("recursiveFileLookup", True)
        .parquet(folder / "found")
    )
