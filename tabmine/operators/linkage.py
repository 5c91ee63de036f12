"""Connectivity-based clustering: single linkage and DBSCAN.

Both use Boruvka's algorithm, in which every cluster merges with its nearest neighboring cluster. Each iteration
is one nearest-neighbor join and at least halves the number of clusters that can still merge. This avoids
materializing all nearby pairs, whose number grows quadratically with density.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tabmine.functions import sql
from tabmine.operators.columns import drop_incomplete_rows
from tabmine.operators.components import connected_components
from tabmine.operators.joins import lookup_join
from tabmine.operators.neighbors import knn_join
from tabmine.operators.ranking import with_rank
from tabmine.session import materialize_checkpoint

NOISE = -1


def single_linkage(
    df: DataFrame, features: Sequence[str], key: str, max_height: float = math.inf
) -> DataFrame:
    """Compute the Euclidean single-linkage hierarchy as ``(merge_no, height, id_a, id_b)``.

    The merges are the edges of a minimum spanning tree over the complete rows, numbered from 1 by height.
    ``max_height`` skips the top of the hierarchy, which is the most expensive part to compute.
    """
    members, points, axes = _distinct_points(df, features, key)
    duplicate_edges = members.filter(f"_point != {sql.quoted(key)}").selectExpr(
        "0D AS height", "_point AS id_a", f"BIGINT({sql.quoted(key)}) AS id_b"
    )
    singletons = points.selectExpr("id", *axes, "id AS cluster")
    _, edges_by_iteration = _merge_until_converged(
        singletons,
        lambda current: _shortest_links(current, axes, max_height),
        keep_unlinked=False,
    )
    edges = reduce(
        DataFrame.union,
        (
            new_edges.select(*duplicate_edges.columns)
            for new_edges in edges_by_iteration
        ),
        duplicate_edges,
    )
    return with_rank(edges, edges.columns).selectExpr(
        "rank + 1 AS merge_no", *edges.columns
    )


def cut_hierarchy(
    df: DataFrame,
    merges: DataFrame,
    key: str,
    *,
    height: float | None = None,
    clusters: int | None = None,
) -> DataFrame:
    """Cut the hierarchy at a height or cluster count and add ``cluster``, the smallest key in each row's cluster."""
    if (height is None) == (clusters is None):
        raise ValueError("Cut either at a height or at a number of clusters.")
    if height is not None:
        selected_merges = merges.filter(col("height") <= height)
    else:
        selected_merges = merges.filter(
            col("merge_no") <= merges.count() + 1 - clusters
        )
    components = connected_components(
        materialize_checkpoint(selected_merges.selectExpr("id_a AS a", "id_b AS b"))
    ).toDF(key, "cluster")
    return df.join(components, key, "left").withColumn(
        "cluster", coalesce("cluster", sql.column(key))
    )


def dbscan(
    df: DataFrame, features: Sequence[str], key: str, eps: float, min_samples: int = 5
) -> DataFrame:
    """Return the complete rows with ``density_cluster`` and ``density_role`` (``core``, ``border`` or ``noise``).

    A core row has at least ``min_samples`` rows within ``eps``, including itself. Each cluster is labeled with its
    smallest core key, a border row gets the smallest label of any core row within ``eps``, and noise gets -1.
    """
    members, points, axes = _distinct_points(df, features, key)
    neighbors = knn_join(
        points, points, axes, min_samples, key="id", value="copies", max_distance=eps
    )
    neighbors = materialize_checkpoint(
        neighbors.selectExpr(
            "id",
            *axes,
            "neighbors.id AS close",
            f"aggregate(neighbors.value, 0L, (total, copies) -> total + copies) >= {min_samples} AS is_core",
        )
    )
    core_points = neighbors.filter("is_core").selectExpr("id", *axes, "id AS cluster")
    # The neighbors found above already connect most core points, so reusing them saves most merge iterations.
    neighbor_edges = (
        neighbors.filter("is_core")
        .selectExpr("id AS a", "explode(close) AS b")
        .filter("a != b")
    )
    core_points = _relabel_clusters(
        core_points,
        materialize_checkpoint(
            neighbor_edges.join(core_points.selectExpr("id AS b"), "b", "semi")
        ),
    )
    core_points, _ = _merge_until_converged(
        core_points,
        lambda current: _find_nearest_cluster_edges(current, axes, eps).select(
            "a", "b"
        ),
    )
    # A non-core point has fewer than min_samples neighbors, so its neighbor list is complete.
    border_points = (
        neighbors.filter("NOT is_core")
        .selectExpr("id AS _point", "explode(close) AS id")
        .join(core_points, "id")
        .groupBy("_point")
        .agg(
            F.min("cluster").alias("density_cluster"),
            lit("border").alias("density_role"),
        )
    )
    point_labels = border_points.union(
        core_points.selectExpr("id", "cluster", "'core'")
    )
    labeled = lookup_join(members, point_labels, ["_point"], "left").drop("_point")
    return labeled.fillna({"density_cluster": NOISE, "density_role": "noise"})


def _distinct_points(
    df: DataFrame, features: Sequence[str], key: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the complete rows with their ``_point`` id, the deduplicated points, and the coordinate column names."""
    axes = [f"_axis{index}" for index in range(len(features))]
    complete_rows = drop_incomplete_rows(df, features).selectExpr(
        "*",
        *(
            f"DOUBLE({sql.quoted(name)}) AS {axis}"
            for name, axis in zip(features, axes)
        ),
    )
    points = materialize_checkpoint(
        complete_rows.groupBy(*axes).agg(
            expr(f"BIGINT(min({sql.quoted(key)})) AS id"), expr("count(*) AS copies")
        )
    )
    return (
        lookup_join(complete_rows, points.selectExpr(*axes, "id AS _point"), axes).drop(
            *axes
        ),
        points,
        axes,
    )


def _merge_until_converged(
    points: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    keep_unlinked: bool = True,
) -> tuple[DataFrame, list[DataFrame]]:
    """Merge clusters along edges ``(a, b)`` until none remain; return the points and each iteration's edges.

    A cluster without an edge never gains one, so when only the edges are needed, ``keep_unlinked=False`` drops
    its points from later iterations.
    """
    edges_by_iteration = []
    while not (
        edges := materialize_checkpoint(find_edges(points).distinct())
    ).isEmpty():
        edges_by_iteration.append(edges)
        points = _relabel_clusters(points, edges, keep_unlinked)
    return points, edges_by_iteration


def _find_nearest_cluster_edges(
    points: DataFrame,
    axes: Sequence[str],
    max_distance: float,
    closest_only: bool = False,
) -> DataFrame:
    """Return edges from points to their nearest neighbor in another cluster.

    Each edge has the source ``cluster``, the distance as ``height``, both point ids and both cluster labels.
    """
    nearest = knn_join(
        points,
        points,
        axes,
        1,
        key="id",
        value="cluster",
        apart="cluster",
        max_distance=max_distance,
        closest_only=closest_only,
    )
    return nearest.selectExpr(
        "id", "cluster", "explode(neighbors) AS other"
    ).selectExpr(
        "cluster",
        "other.distance AS height",
        "least(id, other.id) AS id_a",
        "greatest(id, other.id) AS id_b",
        "least(cluster, other.value) AS a",
        "greatest(cluster, other.value) AS b",
    )


def _shortest_links(
    points: DataFrame, axes: Sequence[str], max_distance: float
) -> DataFrame:
    # Break height ties by endpoint ids so that all clusters order edges the same way, which prevents cycles.
    shortest_edge = F.min(struct("height", "id_a", "id_b", "a", "b")).alias("link")
    return (
        _find_nearest_cluster_edges(points, axes, max_distance, closest_only=True)
        .groupBy("cluster")
        .agg(shortest_edge)
        .select("link.*")
    )


def _relabel_clusters(
    points: DataFrame, edges: DataFrame, keep_unlinked: bool = True
) -> DataFrame:
    """Relabel the clusters connected by ``edges(a, b)`` with the smallest label in their connected component."""
    label_mapping = connected_components(edges).toDF("cluster", "merged")
    joined = lookup_join(
        points, label_mapping, ["cluster"], "left" if keep_unlinked else "inner"
    )
    return materialize_checkpoint(
        joined.withColumn("cluster", coalesce("merged", "cluster")).drop("merged")
    )
