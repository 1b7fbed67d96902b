"""Partition-local path compression over a graph's edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _find_connected_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the smallest node in its connected component, returning rows sorted by node."""
    endpoints = pa.chunked_array(
        [batch[column] for column in ("node", "parent") for batch in batches]
    )
    node_ids = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
    parents = np.arange(len(node_ids))
    while not np.array_equal(src := parents[src], dst := parents[dst]):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return pa.record_batch({"node": node_ids, "parent": node_ids.take(parents)})


def contract(
    links_at_once: int, links: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, buffering a bounded number of edges in memory.

    When the buffer is flushed, the row for its largest node is carried over to the next buffer. This keeps all
    parents of a node connected to each other, provided the input is sorted by node.
    """
    buffer, buffered_rows = [], 0
    for batch in links:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= links_at_once:
            star_edges = _find_connected_components(buffer)
            yield star_edges[:-1]
            buffer, buffered_rows = [star_edges[-1:]], 1
    if buffered_rows:
        yield _find_connected_components(buffer)
