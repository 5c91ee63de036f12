"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabmine.kernels.arrow import rebatch
from tabmine.operators.joins import get_broadcast_threshold, lookup_join
from tabmine.session import materialize_checkpoint

_BYTES_PER_EDGE = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint in the materialized ``edges(a, b)``.

    Components are labelled by their smallest node. Each round contracts every node into the neighbour (or itself)
    with the smallest hash, which shrinks any graph, including paths and stars, by a constant factor on average.
    Once the edge count is small enough, the remaining graph is labelled in a single task.
    """
    return _find_components(edges, seed=0)


def _find_components(edges: DataFrame, seed: int) -> DataFrame:
    edge_count = edges.count()
    if edge_count * _BYTES_PER_EDGE <= get_broadcast_threshold(edges):

        def label_components(batches):
            return map(_label_small_graph, rebatch(batches, edge_count + 1))

        return (
            edges.select("a", "b")
            .coalesce(1)
            .mapInArrow(label_components, "node long, component long")
        )

    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, b, b, a) AS (node, candidate)"
    )
    leaders = materialize_checkpoint(
        candidates.groupBy("node").agg(
            expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader")
        )
    )
    leader_edges = lookup_join(
        lookup_join(edges, leaders.toDF("a", "one"), ["a"]),
        leaders.toDF("b", "other"),
        ["b"],
    )
    contracted = leader_edges.filter("one != other").selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b"
    )
    leader_components = _find_components(
        materialize_checkpoint(contracted.distinct()), seed + 1
    ).toDF("leader", "part")
    node_components = materialize_checkpoint(
        lookup_join(leaders, leader_components, ["leader"], "left").selectExpr(
            "node", "coalesce(part, leader) AS part"
        )
    )
    component_labels = node_components.groupBy("part").agg(
        F.min("node").alias("component")
    )
    return lookup_join(node_components, component_labels, ["part"]).select(
        "node", "component"
    )


def _label_small_graph(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "component": nodes[roots]})
