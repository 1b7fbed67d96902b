import random
from collections import Counter

import pytest

from tests.support import assert_same_rows, settings
from vulnsift.operators.graphs import find_connected_components, resolve_replacements

RECORDS_SCHEMA = "file_path STRING, Mitre_CVE_ID STRING, Mitre_Report_State STRING, Mitre_Replaced_By STRING"


def reference_components(node_sets: list[list[str]]) -> list[tuple]:
    labels = {node: node for nodes in node_sets for node in nodes}
    for nodes in filter(None, node_sets):
        labels_to_merge = {labels[node] for node in nodes}
        labels = {
            node: min(labels_to_merge) if label in labels_to_merge else label
            for node, label in labels.items()
        }
    sizes = Counter(labels.values())
    return [(node, label, sizes[label]) for node, label in labels.items()]


@pytest.mark.parametrize("links_at_once", [7, 1000])
def test_connected_components_span_partitions_and_batches(spark, links_at_once):
    rng = random.Random(links_at_once)
    path = rng.sample([f"path{n}" for n in range(300)], 300)
    node_sets = [
        *(path[n : n + 2] for n in range(300)),
        *(["the largest hub", f"spoke{n}"] for n in range(200)),
        *(
            [f"é{rng.randrange(300)}" for _ in range(rng.randrange(4))]
            for _ in range(200)
        ),
    ]
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, spark_conf):
        components_df = find_connected_components(
            spark.createDataFrame(
                [(nodes,) for nodes in node_sets], "ids ARRAY<STRING>"
            ),
            links_at_once,
        )
        assert_same_rows(components_df.collect(), reference_components(node_sets))


def test_null_and_empty_node_sets_produce_no_components(spark):
    assert (
        find_connected_components(
            spark.createDataFrame([(None,), ([],)], "ids ARRAY<STRING>")
        ).collect()
        == []
    )


def test_resolve_replacements_handles_long_chains_and_cycles(spark):
    replacements = {f"chain{n}": f"chain{n + 1}" for n in range(70)}
    replacements |= {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "lost": "nowhere",
        "x": "end",
        "end": "",
    }
    rows = [
        ("1", cve_id, "REJECTED", target) for cve_id, target in replacements.items()
    ]
    rows += [("1", "chain70", "PUBLISHED", "a"), ("2", "chain70", "REJECTED", "a")]
    expected = [
        *((f"chain{n}", "live", "chain70", 70 - n) for n in range(70)),
        *((cve_id, "cycle", None, None) for cve_id in ("self", "a", "b", "c", "tail")),
        ("lost", "unknown", "nowhere", 1),
        ("x", "dead_end", "end", 1),
        ("end", "dead_end", "end", 0),
    ]
    assert_same_rows(
        resolve_replacements(spark.createDataFrame(rows, RECORDS_SCHEMA)).collect(),
        expected,
    )
