"""Graph algorithms over CVEs that are exploited together or that replace one another.

Both jobs are iterative and checkpoint each iteration to shared storage, so losing an executor costs at most one.
"""

from functools import partial

from pyspark.sql import DataFrame

from vulnsift.frames import aggregate, project, union_by_name
from vulnsift.functions.nested import explode_once
from vulnsift.functions.sql import literal, inline_structs, struct
from vulnsift.operators import mentions, mitre
from vulnsift.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from vulnsift.session import checkpoint_and_count
from vulnsift.tasks.links import contract

LINK_BUFFER_SIZE = 1_000_000


def _contract_graph(edges: DataFrame, buffer_size: int) -> tuple[DataFrame, int]:
    """Connect each node's parents, compress paths within each partition, then checkpoint and count the edges.

    The first contraction leaves one edge per node and buffer, so high-degree nodes add few rows to the shuffle.
    Its input is sorted so that a retried task gets the same buffer boundaries and emits the same edges.
    """
    id_type = dict(edges.dtypes)["node"]
    schema = f"node {id_type}, parent {id_type}"

    def contract_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("node", "parent").mapInArrow(
            partial(contract, buffer_size), schema
        )

    checkpointed, counts = checkpoint_and_count(
        contract_partitions(contract_partitions(edges).repartition("node"))
    )
    return checkpointed, counts["n_rows"]


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that keep the graph from being a star forest, as ``parent``, each with its ``lowest`` parent."""
    endpoints = inline_structs(
        [struct(parent="node", above="parent"), struct(parent="parent", above="NULL")]
    )
    nodes = aggregate(
        edges.filter("node != parent").selectExpr(endpoints),
        "parent",
        lowest="min(above)",
        n_links="count(*)",
    )
    return nodes.filter("lowest IS NOT NULL AND n_links > 1").drop("n_links")


def components(edges: DataFrame, buffer_size: int = LINK_BUFFER_SIZE) -> DataFrame:
    """Give each end of the ``(node, parent)`` links, as ``node``, its ``group_id``: the smallest id it can reach.

    Passes alternate the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond": hand a node's
    children to its lowest parent, and join its parents. That takes about log n passes, and no group is ever gathered
    in one task.
    """
    edges, n_edges = _contract_graph(edges.select("node", "parent"), buffer_size)
    while not (inner_nodes := _find_inner_nodes(edges)).isEmpty():
        hot_keys = find_hot_keys(edges, "parent", n_edges)
        joined = salted_join(
            edges, inner_nodes, ["parent"], "left", hot=hot_keys, spread_by="node"
        )
        edges, n_edges = _contract_graph(
            project(joined, "node", parent="coalesce(lowest, parent)"), buffer_size
        )
    return aggregate(edges, "node", group_id="min(parent)")


def find_connected_components(
    id_sets: DataFrame, buffer_size: int = LINK_BUFFER_SIZE
) -> DataFrame:
    """Group the ids that share an ``ids`` array, directly or transitively.

    Returns each ``node`` with its ``group_id`` (the smallest id in the component) and ``group_size``. Each array's
    members are connected only to its smallest id, rather than pairwise.
    """
    edges = project(
        project(id_sets, "ids", parent="array_min(ids)"),
        node="explode(ids)",
        parent="parent",
    )
    members, counts = checkpoint_and_count(components(edges, buffer_size))
    group_sizes = aggregate(members, "group_id", n_rows="count(*)")
    hot_keys = find_hot_keys_from_counts(group_sizes, "group_id", counts["n_rows"])
    joined = salted_join(
        members, group_sizes, ["group_id"], "inner", hot=hot_keys, spread_by="node"
    )
    return project(joined, "node", "group_id", group_size="n_rows")


def find_exploit_chain_groups(
    exploits: DataFrame, module_envelopes: DataFrame
) -> DataFrame:
    """Group CVEs referenced by the same ExploitDB entry or Metasploit module, so they can be patched together."""
    id_sets = [
        project(
            exploits,
            ids=f"regexp_extract_all(codes, {literal(mentions.EXPLOIT_INDEX_ID)}, 0)",
        ),
        project(
            mentions.read_modules(module_envelopes, by_module=True),
            ids=explode_once("cve_ids"),
        ),
    ]
    return find_connected_components(union_by_name(id_sets)).withColumnRenamed(
        "node", "CVE_ID"
    )


def resolve_replacements(records: DataFrame) -> DataFrame:
    """Resolve each rejected MITRE record's replacement chain to the id that should be tracked instead.

    The ``outcome`` is ``live``, ``unknown`` (no such record), ``dead_end`` (rejected without a replacement) or
    ``cycle``. Pointer jumping doubles the hops covered in each iteration, so a chain of n needs about log n iterations.
    The record nearest a chain's end always resolves, so if an iteration resolves none, the rest all lead into cycles.
    """
    is_rejected = "Mitre_Report_State = 'REJECTED'"
    has_replacement = f"({is_rejected} AND Mitre_Replaced_By != '')"
    initial = project(
        mitre.one_per_cve(records),
        CVE_ID="Mitre_CVE_ID",
        outcome=f"CASE WHEN NOT {is_rejected} THEN 'live' WHEN NOT {has_replacement} THEN 'dead_end' END",
        final_id=f"IF({has_replacement}, Mitre_Replaced_By, Mitre_CVE_ID)",
        n_hops=f"bigint({has_replacement})",
    )
    resolved = []
    current, counts = checkpoint_and_count(initial, n_open="outcome IS NULL")
    while counts["n_open"] and (not resolved or counts["n_open"] < counts["n_rows"]):
        unresolved = current.filter("outcome IS NULL")
        all_records = union_by_name([*resolved, current])
        next_hops = project(
            all_records, ahead="struct(outcome, final_id, n_hops)", final_id="CVE_ID"
        )
        hot_keys = find_hot_keys(unresolved, "final_id", counts["n_open"])
        updated = project(
            salted_join(
                unresolved,
                next_hops,
                ["final_id"],
                "left",
                hot=hot_keys,
                spread_by="CVE_ID",
            ),
            "CVE_ID",
            outcome="IF(ahead IS NULL, 'unknown', ahead.outcome)",
            final_id="coalesce(ahead.final_id, final_id)",
            n_hops="n_hops + coalesce(ahead.n_hops, 0)",
        )
        resolved.append(current.filter("outcome IS NOT NULL"))
        current, counts = checkpoint_and_count(updated, n_open="outcome IS NULL")

    return project(
        union_by_name([*resolved, current]).filter(
            "n_hops > 0 OR outcome = 'dead_end'"
        ),
        "CVE_ID",
        outcome="coalesce(outcome, 'cycle')",
        final_id="IF(outcome IS NULL, NULL, final_id)",
        n_hops="IF(outcome IS NULL, NULL, int(n_hops))",
    )
