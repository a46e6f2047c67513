"""Connected components by randomised contraction.

Each iteration labels every node with the lowest-hash node among itself and its neighbours, then
relabels the edges to match. This shrinks any graph, including chains, by a constant fraction.
Leaders are selected with partial aggregation, and edges of high-degree nodes are salted when they
are relabelled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from slotwise.operators.skew import salted_join
from slotwise.sources.workspace import stage

EDGE_SCHEMA = "node long, other long"
# Contract the graph until the remaining edges fit in a single task.
MAX_EDGES_PER_TASK = 500_000


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a star forest linking each non-root node to the smallest node in its component."""
    node_ids, edges = np.unique(np.stack((src, dst)), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = parent != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_leaf], "other": node_ids[parent[is_leaf]]}
    )


def _solve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        yield spanning_stars(edges["node"].to_numpy(), edges["other"].to_numpy())


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return stage(
        edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Apply an (old, new) ``mapping`` to ``columns``, leaving unmapped values unchanged."""
    result = df
    for column in columns:
        joined = salted_join(
            result, mapping.toDF(column, "new_name"), [column], census=df
        )
        result = joined.withColumn(column, coalesce("new_name", column)).select(
            *df.columns
        )
    return result


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_node(col: str):
        return struct(
            xxhash64(col, lit(iteration)).alias("draw"), F.col(col).alias("node")
        )

    candidates = edges.select(
        explode(array("node", "other")).alias("node"),
        least(hash_node("node"), hash_node("other")).alias("offer"),
    )
    return stage(
        candidates.groupBy("node").agg(
            min_by("offer.node", "offer.draw").alias("label")
        )
    )


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Assign a component ``label`` to every node in the (``node``, ``other``) edge list.

    The label is one of the component's nodes. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    edges, leader_maps = _deduplicate_edges(edges), []
    while not leader_maps or edges.count() > max_task_edges:
        leader_maps.append(leaders := _select_leaders(edges, len(leader_maps)))
        edges = _deduplicate_edges(_relabel_nodes(edges, leaders, "node", "other"))

    labels = stage(edges.coalesce(1).mapInArrow(_solve_local_components, EDGE_SCHEMA))
    for leaders in reversed(leader_maps):
        labels = stage(_relabel_nodes(leaders, labels, "label"))
    return labels
