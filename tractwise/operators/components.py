"""Connected components for graphs of any size and diameter.

Each iteration shuffles the edges by node, merges locally connected nodes within each partition,
and contracts the graph to the edges that link partitions. Representatives are chosen in
pseudo-random order, so the graph shrinks by a constant factor per iteration regardless of topology
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators.joins import lookup_join
from tractwise.workspace import materialize

# Arrow batches a task holds in memory at once: two million edges at the default batch size.
BATCHES_PER_MERGE = 200
# Once the graph has at most this many edges, a single task labels the remainder.
MAX_SINGLE_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame,
    batches_at_once: int = BATCHES_PER_MERGE,
    max_local_edges: int = MAX_SINGLE_TASK_EDGES,
) -> DataFrame:
    """Compute connected components from an edge list with 64-bit integer columns ``a`` and ``b``.

    Returns one row per ``node`` with its ``component``, the id of a representative node.
    """
    label_history = []
    edges = materialize(edges.select("a", "b"))
    for seed in count():
        if edges.count() <= max_local_edges:
            break
        both_directions = F.inline(
            F.array(F.struct("a", "b"), F.expr("struct(b AS a, a AS b)"))
        )
        local_labels = materialize(
            edges.select(both_directions)
            .hint("rebalance", "a")
            .sortWithinPartitions("a")
            .mapInArrow(
                partial(_merge_locally, seed, batches_at_once),
                "node bigint, leader bigint, at_home boolean",
            )
        )
        leaders = (
            local_labels.where("at_home")
            .groupBy("node")
            .agg(F.min("leader").alias("component"))
        )
        label_history.append(leaders)
        edges = materialize(
            lookup_join(local_labels, leaders, ["node"], "inner")
            .where(F.col("leader") != F.col("component"))
            .selectExpr(
                "least(leader, component) AS a", "greatest(leader, component) AS b"
            )
            .distinct()
        )

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "node bigint, component bigint"
        )
    )
    for previous_labels in reversed(label_history):
        component_mapping = labels.toDF("component", "merged")
        labels = lookup_join(previous_labels, component_mapping, ["component"]).select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of a graph contained entirely in one partition."""
    for labels in _merge_locally(0, None, batches):
        yield pa.record_batch({"node": labels["node"], "component": labels["leader"]})


def _merge_locally(
    seed: int, batches_at_once: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a representative (``leader``) to every node in each chunk of batches.

    ``at_home`` is true if the chunk contains outgoing edges of the node.
    """
    while chunk := list(islice(batches, batches_at_once)):
        table = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
        # The hash is a bijection on 64-bit integers, so it permutes nodes without collisions.
        _, first_indices, ranks = np.unique(
            pd.util.hash_array(endpoints ^ seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        sources, targets = np.split(ranks, 2)
        is_source = np.bincount(sources, minlength=len(nodes)) > 0
        leaders = nodes[union_find_roots(len(nodes), sources, targets)]
        yield pa.record_batch({"node": nodes, "leader": leaders, "at_home": is_source})


def union_find_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each node's root using vectorized union-find (link to lower root, compress paths)."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[sources] != parent[targets]).any():
        sources = parent[sources[unmerged]]
        targets = parent[targets[unmerged]]
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
