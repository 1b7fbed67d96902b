"""Near-duplicate detection by MinHash with sequential Bayesian verification (Satuluri and Parthasarathy, "BayesLSH").

1. Documents with equal shingle sets collapse into one node, so exact duplicates add no work.
2. Signatures are split into LSH bands. Nodes that share a bucket join the neighbourhood of its smallest node, the leader.
3. Neighbourhoods are split into tiles of bounded size. Within a tile, signatures are compared batch by batch, and a
   pair is pruned once its posterior probability of being similar falls below the miss probability.
4. Texts are fetched only for remaining candidates. Edges are verified on the full shingle sets, and their spanning
   forest is passed to a distributed connected components algorithm.
5. If a neighbourhood spans several tiles and still has several components, members outside the largest are compared
   with all its blocks. No candidate is lost, while a huge group that is already connected takes linear work.
6. If there are many such members, as when documents share a template, they are pruned first: a node that shares too
   few shingles with other components cannot match any of them and is skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnsift.frames import aggregate, extend, first_per_key, project, union_by_name
from vulnsift.llm.columns import (
    ROW_KEY,
    join_findings,
    unique_column_name,
    materialize_for_join,
    keyed_texts,
    map_to_rows,
    map_texts,
    with_struct_fields,
)
from vulnsift.llm.tasks import minhash
from vulnsift.operators.graphs import components
from vulnsift.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from vulnsift.session import checkpoint, checkpoint_and_count, get_shuffle_partitions

_TILE_COLUMNS = "tile BIGINT, node BIGINT, label BIGINT, signature BINARY"
_LINK_COLUMNS = "node BIGINT, parent BIGINT"
_SHINGLE_COLUMNS = "node BIGINT, label BIGINT, n_shingles BIGINT, shingle BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 2 in 100,000 for a pair exactly at the threshold, and under
    1 in ten million at 80% similarity. No pair below the threshold is ever matched.

    Attributes:
        shingle_words: The number of words per shingle. Words are split on ASCII whitespace, with A-Z lower-cased.
        percent: The minimum Jaccard similarity of the shingle sets.
        miss_probability: The posterior probability of being similar below which a pair is pruned.
        block_documents: The approximate maximum number of documents per block. A tile is one or two blocks.
        block_shingles: The approximate maximum number of shingles per block. Both block limits bound task memory
            and do not affect results.
        direct_blocks: A neighbourhood with more blocks than this outside its largest component is pruned before
            comparison. This does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows_per_band: int = 5
    miss_probability: float = 1e-6
    block_documents: int = 400
    block_shingles: int = 500_000
    direct_blocks: int = 16

    def __post_init__(self):
        if (
            not 0 < self.bands * self.rows_per_band <= minhash.N_HASHES
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"bands must fit {minhash.N_HASHES} hashes, and percent must be from 1 to 100"
            )

    def verifier(self) -> minhash.SimilarityVerifier:
        return minhash.SimilarityVerifier(
            self.shingle_words,
            self.percent,
            self.bands,
            self.rows_per_band,
            self.miss_probability,
        )

    def load(self) -> str:
        """Return SQL for the block capacity that a node uses, in shingles."""
        min_load = self.block_shingles // self.block_documents
        return f"least(greatest(n_shingles, {min_load}), {self.block_shingles})"

    def blocks(self, load: str) -> str:
        """Return SQL for the number of blocks needed for a total load."""
        return f"ceil(({load}) / {self.block_shingles})"


def _build_neighbourhoods(
    nodes: DataFrame, n_nodes: int, config: SimilarityConfig
) -> DataFrame:
    """Return ``(leader, node, load, signature)`` rows. Nodes that share an LSH bucket have a leader in common."""
    rows_per_band = config.rows_per_band
    banded = project(
        nodes, "node", "signature", band=f"explode(sequence(0, {config.bands - 1}))"
    )
    banded = project(
        banded,
        "node",
        bucket=f"xxhash64(band, substring(signature, band * {rows_per_band} + 1, {rows_per_band}))",
    )
    shared_buckets = checkpoint(
        aggregate(banded, "bucket", leader="min(node)", n_rows="count(*)").filter(
            "n_rows > 1"
        )
    )
    hot_keys = find_hot_keys_from_counts(
        shared_buckets, "bucket", n_nodes * config.bands
    )
    leaders = shared_buckets.select("bucket", "leader").hint("shuffle_hash")
    members = salted_join(
        banded, leaders, ["bucket"], "inner", hot=hot_keys, spread_by="node"
    )
    node_attributes = project(nodes, "node", "signature", load=config.load())
    return members.select("leader", "node").distinct().join(node_attributes, "node")


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood block. Replicating the leader to each connects most large groups in one pass."""
    blocks = "IF(node = leader, sequence(0, n_blocks - 1), array(pmod(xxhash64(leader, node), n_blocks)))"
    assignments = extend(members, block=f"explode({blocks})")
    return project(
        assignments,
        tile="xxhash64(leader, block)",
        node="node",
        label="node",
        signature="signature",
    )


def _find_unresolved_members(
    labelled: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return members of multi-component neighbourhoods, with block counts inside and outside the largest component."""
    labelled, totals = checkpoint_and_count(
        labelled.select("leader", "node", "label", "load", "signature")
    )
    unresolved = aggregate(
        aggregate(labelled, "leader", "label", load="sum(load)"),
        "leader",
        largest="max_by(label, struct(load, label))",
        n_inside=config.blocks("max(load)"),
        n_outside=config.blocks("sum(load) - max(load)"),
    ).filter("n_outside > 0")
    hot_keys = find_hot_keys(labelled, "leader", totals["n_rows"])
    return salted_join(
        labelled, unresolved, ["leader"], "inner", hot=hot_keys, spread_by="node"
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that could still match another component, using shingle counts instead of pairwise comparisons.

    The fraction of a node's shingles found in other components is an upper bound on its Jaccard similarity to their
    nodes: the intersection contains only such shingles, and the union is at least the node's own set.
    """
    labelled = texts.join(members.select("node", "label").distinct(), "node")
    shingles = labelled.mapInArrow(
        partial(minhash.shingle_rows, config.shingle_words), _SHINGLE_COLUMNS
    )
    shingle_stats = aggregate(
        shingles, "shingle", n_rows="count(*)", is_shared="min(label) < max(label)"
    )
    shared = materialize_for_join(shingle_stats.filter("is_shared"))
    (n_rows,) = shared.selectExpr("coalesce(sum(n_rows), 0)").first()
    matched = salted_join(
        shingles,
        shared,
        ["shingle"],
        "semi",
        hot=find_hot_keys_from_counts(shared, "shingle", n_rows),
        spread_by="node",
    )
    counts = aggregate(matched, "node", "n_shingles", n_shared="count(*)")
    return members.join(
        counts.filter(f"100 * n_shared >= {config.percent} * n_shingles"),
        "node",
        "semi",
    )


def _build_remaining_tiles(
    multi_block_members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Build tiles that pair each node outside a neighbourhood's largest component with all its candidate matches."""
    members = _find_unresolved_members(
        extend(
            multi_block_members.join(groups, "node", "left"),
            label="coalesce(group_id, node)",
        ),
        config,
    )
    is_oversized = f"n_outside > {config.direct_blocks}"
    if not (oversized := members.filter(is_oversized)).isEmpty():
        members = members.filter(f"NOT {is_oversized}").unionByName(
            _find_unresolved_members(
                _prune_candidates(oversized, texts, config), config
            )
        )

    block = "IF(label = largest, n_outside + pmod(xxhash64(node), n_inside), pmod(xxhash64(node), n_outside))"
    other_blocks = "array_remove(sequence(0, n_outside + IF(label = largest, 0, n_inside) - 1), block)"
    assignments = extend(extend(members, block=block), other=f"explode({other_blocks})")
    tile = "xxhash64(leader, least(block, other), greatest(block, other))"
    return project(
        assignments, tile=tile, node="node", label="label", signature="signature"
    )


def _in_tiles(rows: DataFrame, step: Callable, columns: str) -> DataFrame:
    """Apply ``step`` to rows partitioned by tile. A fixed partition count stops AQE coalescing this CPU-heavy stage."""
    partitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")
    return checkpoint(map_to_rows(partitioned, step, columns))


def _get_node_texts(
    node_ids: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return one ``(node, text)`` row per distinct node in ``node_ids``."""
    keys = materialize_for_join(
        nodes.select("node", *ROW_KEY).join(node_ids.distinct(), "node")
    )
    texts = join_findings(docs.select("doc_id", "text"), keys, "wanted", "inner")
    return checkpoint(
        first_per_key(
            project(texts, node="wanted.node", text="make_valid_utf8(text)"),
            ["node"],
            "node",
        )
    )


def _find_connected_components(
    nodes: DataFrame, n_nodes: int, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, group_id)`` for nodes with at least one edge."""
    members, member_totals = checkpoint_and_count(
        _build_neighbourhoods(nodes, n_nodes, config)
    )
    sizes = aggregate(
        members, "leader", n_rows="count(*)", n_blocks=config.blocks("sum(load)")
    )
    multi_block_sizes, multi_block_totals = checkpoint_and_count(
        sizes.filter("n_blocks > 1")
    )
    hot_keys = find_hot_keys_from_counts(
        multi_block_sizes, "leader", member_totals["n_rows"]
    )
    members = salted_join(
        members, multi_block_sizes, ["leader"], "left", hot=hot_keys, spread_by="node"
    ).fillna(1, "n_blocks")

    verifier = config.verifier()
    multi_block_members = members.filter("n_blocks > 1")
    candidates = _in_tiles(
        _build_initial_tiles(members), verifier.screen, _TILE_COLUMNS
    )
    # Fetch the texts for both the initial and the remaining tiles in a single scan of the documents.
    texts = _get_node_texts(
        candidates.select("node").union(multi_block_members.select("node")), nodes, docs
    )

    groups = components(
        _in_tiles(candidates.join(texts, "node"), verifier.link, _LINK_COLUMNS)
    )
    if multi_block_totals["n_rows"]:
        candidates = _in_tiles(
            _build_remaining_tiles(multi_block_members, groups, texts, config),
            verifier.screen,
            _TILE_COLUMNS,
        )
        new_edges = _in_tiles(
            candidates.join(texts, "node"), verifier.link, _LINK_COLUMNS
        )
        if not new_edges.isEmpty():
            groups = components(
                union_by_name([new_edges, project(groups, "node", parent="group_id")])
            )
    return groups


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one ``(doc_id, text_hash, n_shingles, component_id, kept)`` row per document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals ``doc_id``. A text
    with fewer words than a shingle counts as one shingle. A document without words, text or id is never matched and is
    always kept. Rows that share an id are compared separately by their own text. Other columns are ignored.
    """
    sketch_schema = "n_shingles BIGINT, set_digest BINARY, signature BINARY"
    sketch = map_texts(partial(minhash.sketches, config.shingle_words), sketch_schema)
    sketches, sketch_totals = checkpoint_and_count(
        with_struct_fields(keyed_texts(docs), sketch).drop("text")
    )
    sketches = extend(
        sketches,
        set_key="IF(doc_id IS NOT NULL AND n_shingles > 0, base64(set_digest), NULL)",
    )

    distinct_sets = aggregate(
        sketches.filter("set_key IS NOT NULL"),
        "set_key",
        "n_shingles",
        "signature",
        text_hash="min_by(text_hash, doc_id)",
        doc_id="min(doc_id)",
    )
    nodes, node_totals = checkpoint_and_count(
        extend(distinct_sets, node="monotonically_increasing_id()")
    )
    groups = _find_connected_components(nodes, node_totals["n_rows"], docs, config)

    linked, node_totals = checkpoint_and_count(
        groups.join(nodes.select("node", "set_key", "doc_id"), "node")
    )
    group_min_ids = aggregate(
        linked, "group_id", linked_id="min(doc_id)", n_rows="count(*)"
    )
    hot_keys = find_hot_keys_from_counts(
        group_min_ids, "group_id", node_totals["n_rows"]
    )
    linked = salted_join(
        linked, group_min_ids, ["group_id"], "inner", hot=hot_keys, spread_by="node"
    ).select("set_key", "linked_id")
    component_ids = union_by_name(
        [linked, project(nodes, "set_key", linked_id="doc_id")]
    )
    component_ids = aggregate(component_ids, "set_key", linked_id="min(linked_id)")

    hot_keys = find_hot_keys(sketches, "set_key", sketch_totals["n_rows"])
    rows = salted_join(
        sketches,
        component_ids,
        ["set_key"],
        "left",
        hot=hot_keys,
        spread_by="doc_id, text_hash",
    )
    rows = project(
        rows, *ROW_KEY, "n_shingles", component_id="coalesce(linked_id, doc_id)"
    )
    return extend(rows, kept="doc_id <=> component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` keeps, with their columns unchanged.

    The smallest id in each group is kept. If several rows have that id and the same text, an arbitrary one is kept.
    """
    eligible = near_duplicate_groups(docs, config).filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    )
    affected_keys = materialize_for_join(
        aggregate(eligible, *ROW_KEY, "kept", n_rows="count(*)").filter(
            "NOT kept OR n_rows > 1"
        )
    )
    temp_col = unique_column_name(docs, "affected")
    unaffected_docs = join_findings(docs, affected_keys, temp_col, "anti")
    if (duplicate_keys := affected_keys.filter("kept")).isEmpty():
        return unaffected_docs
    row_number = F.expr(f"row_number() OVER (PARTITION BY {temp_col} ORDER BY doc_id)")
    return unaffected_docs.union(
        join_findings(docs, duplicate_keys, temp_col, "inner")
        .withColumn(temp_col, row_number)
        .filter(f"{temp_col} = 1")
        .drop(temp_col)
    )
