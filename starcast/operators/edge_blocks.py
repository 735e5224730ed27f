"""Task-local connected components over bounded blocks of edges."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def block_leaders(
    batches: Iterable[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each `node` in a block to its `leader`, the minimum-rank node reachable in that block.

    Each edge has endpoints `a` and `b` with ranks `rank_a` and `rank_b`. Node ranks must be unique.
    """
    for block in _rebatch(batches, block_edges):
        endpoints, ranks = (
            np.concatenate(
                [block[f"{prefix}{endpoint}"].to_numpy() for endpoint in "ab"]
            )
            for prefix in ("", "rank_")
        )
        _, first_indices, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        leaders = nodes[_min_component_labels(node_indices.reshape(2, -1), len(nodes))]
        yield pa.record_batch([nodes, leaders], names=["node", "leader"])


def _rebatch(batches: Iterable[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    buffer, remaining = [], block_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = block_size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < block_size:
        yield pa.Table.from_batches(buffer)


def _min_component_labels(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the smallest index in its component; `endpoints` has shape (2, n)."""
    labels = np.arange(node_count)
    while endpoints.size:
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return labels
