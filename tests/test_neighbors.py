"""Tests for neighbor joins and the clustering built on them, covering the code paths used for large tables."""

import tracemalloc
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tabmine.kernels.arrow import to_list_array, serialize_table
from tabmine.kernels.spatial import NO_TAG
from tabmine.operators import linkage
from tabmine.operators.components import connected_components
from tabmine.operators.joins import BROADCAST_BYTES_SETTING
from tabmine.operators.linkage import cut_hierarchy, dbscan, single_linkage
from tabmine.operators.neighbors import (
    _Search,
    _search_own_cell,
    approx_knn_self_join,
    knn_join,
    radius_join,
)
from tabmine.session import session_settings, get_shared_dir
from tests import brute_force
from tests.support import (
    assert_close,
    assert_same_rows,
    to_pandas,
    create_points_df,
    create_df_from_columns,
)


@pytest.fixture
def points():
    """Return skewed points: a third are duplicates of one point, and a few are extreme outliers."""
    values = np.random.default_rng(4).normal(size=(1_500, 3)).round(1)
    values[::3], values[1:20:3] = values[0], values[1:20:3] * 1_000
    return values


def get_scratch_file_sizes(spark):
    """Return the size in bytes of each intermediate result file, keyed by path."""
    sizes = {}
    for directory, _, file_names in Path(urlparse(get_shared_dir(spark)).path).walk():
        for file_name in file_names:
            with suppress(FileNotFoundError):
                sizes[directory / file_name] = (directory / file_name).stat().st_size
    return sizes


def scratch_bytes_since(spark, files_before):
    return sum(
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in files_before
    )


def test_partitioned_knn_join_matches_brute_force(spark, points, at_scale):
    search_ids = np.where(np.arange(1_502) < 1_495, np.arange(1_502) % 2, 2)
    folds = np.arange(1_502) % 5
    df, features = create_points_df(
        spark, [*points, [np.nan, 0, 0], [0, np.inf, 0]], search=search_ids, fold=folds
    )
    result = to_pandas(
        knn_join(
            df, df, features, 7, key="id", value="fold", by="search", apart="fold"
        ),
        "id",
    )
    excluded = ((search_ids[:, None] != search_ids) | (folds[:, None] == folds))[
        :-2, :-2
    ]
    for neighbors, indices, distances in zip(
        result.neighbors, *brute_force.nearest(points, points, 7, excluded)
    ):
        expected = [
            (distance, index, folds[index])
            for index, distance in zip(indices, distances)
            if distance < np.inf
        ]
        assert_close([list(neighbor.values()) for neighbor in neighbors], expected)
    assert list(result.neighbors[-2:].map(len)) == [0, 0]


def test_approx_knn_is_independent_of_join_strategy_and_partitioning(spark, points):
    df, features = create_points_df(spark, points)
    broadcast_result = approx_knn_self_join(
        df, features, features[:2], 3, "id", shortlist=8
    ).toArrow()
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        partitioned_result = approx_knn_self_join(
            df.repartition(3), features, features[:2], 3, "id", shortlist=8
        ).toArrow()
    assert broadcast_result.num_rows == len(points)
    assert (
        broadcast_result.sort_by("id").to_pylist()
        == partitioned_result.sort_by("id").to_pylist()
    )


@pytest.mark.parametrize(
    "settings", [{}, {"slack": 0.5}], ids=["no slack", "some slack"]
)
def test_approx_knn_meets_error_bound_when_proxy_candidates_overflow_shortlist(
    spark, settings
):
    points = np.random.default_rng(6).normal(size=(600, 4))
    df, features = create_points_df(spark, points)
    result = to_pandas(
        approx_knn_self_join(
            df, features, features[:2], 3, "id", shortlist=8, **settings
        ),
        "id",
    )
    distances = np.array(
        [
            [neighbor["distance"] for neighbor in neighbors]
            for neighbors in result.neighbors
        ]
    )
    _, exact_distances = brute_force.nearest(
        points, points, 3, np.eye(len(points), dtype=bool)
    )
    assert (distances >= exact_distances - 1e-8).all()
    assert (distances <= (1 + settings.get("slack", 0)) * exact_distances + 1e-8).all()


def test_queries_far_from_all_training_rows_still_get_neighbors(
    spark, points, at_scale
):
    query_df, features = create_points_df(spark, points[:600] + 50)
    train_df, _ = create_points_df(spark, points)
    result = to_pandas(knn_join(query_df, train_df, features, 150, key="id"), "id")
    expected = brute_force.nearest(points[:600] + 50, points, 150)[0]
    assert [
        [neighbor["id"] for neighbor in neighbors] for neighbors in result.neighbors
    ] == expected.tolist()


def test_partitioned_knn_join_finds_closest_pair_per_group(spark, points, at_scale):
    group_ids = (points[:, 0] > 0) + 2 * (points[:, 1] > 1)
    points = points + group_ids[:, None] * [2.0, 0.3, 0]
    df, features = create_points_df(spark, points, side=group_ids)
    result = knn_join(df, df, features, 1, key="id", apart="side", closest_only=True)
    closest = to_pandas(
        result.selectExpr("side", "explode(neighbors.distance) AS gap")
        .groupBy("side")
        .min("gap"),
        "side",
    )
    distances = np.where(
        group_ids[:, None] == group_ids, np.inf, brute_force.distances(points, points)
    )
    assert_close(
        closest["min(gap)"],
        [distances[group_ids == group_id].min() for group_id in range(4)],
    )


def test_broadcast_and_partitioned_joins_preserve_passthrough_columns(spark, points):
    df, features = create_points_df(spark, points[:200])
    query_df = df.selectExpr(
        "*",
        "1 AS `never.null`",
        "array(id) AS list",
        "struct(1, 'a') AS pair",
        "timestamp_micros(id) AS at",
    )
    broadcast_result = knn_join(query_df, df, features, 2, key="id").toArrow()
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert_same_rows(
            knn_join(query_df, df, features, 2, key="id").toArrow(), broadcast_result
        )


def test_empty_training_table_returns_no_neighbors(spark):
    df, features = create_points_df(spark, [[0.0], [1.0]])
    assert [
        row.neighbors
        for row in knn_join(df, df.where("id < 0"), features, 3, key="id").collect()
    ] == [[], []]


def test_radius_join_finds_all_pairs_in_skewed_cell(spark, points, at_scale):
    df, features = create_points_df(spark, points)
    left_ids, right_ids = np.nonzero(
        np.triu(brute_force.distances(points, points).round(9) <= 0.3)
    )
    assert_close(
        to_pandas(radius_join(df, features, 0.3, "id"), "id_a", "id_b")[
            ["id_a", "id_b"]
        ],
        np.column_stack([left_ids, right_ids]),
    )


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    nodes = np.random.default_rng(0).permutation(300)
    src = [*nodes[:99], *[nodes[100]] * 149, *nodes[250::2]]
    dst = [*nodes[1:100], *nodes[101:250], *nodes[251::2]]
    adjacency = np.zeros((300, 300), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        result = to_pandas(
            connected_components(create_df_from_columns(spark, a=src, b=dst)), "node"
        )
    assert list(result.component) == list(brute_force.components(adjacency))


def test_dbscan_assigns_shared_border_point_to_lowest_cluster_id(spark):
    coordinates = [
        2.0,
        2.1,
        2.2,
        2.3,
        1.0,
        0.0,
        -0.1,
        -0.2,
        -0.3,
        9.0,
        20.0,
        20.0,
        20.0,
        20.0,
        np.nan,
    ]
    df, features = create_points_df(spark, np.array(coordinates)[:, None])
    result = to_pandas(dbscan(df, features, "id", eps=1.0, min_samples=4), "id")
    assert list(result.density_cluster) == [0] * 5 + [5] * 4 + [-1] + [10] * 4
    assert (
        list(result.density_role)
        == ["core"] * 4 + ["border"] + ["core"] * 4 + ["noise"] + ["core"] * 4
    )


def test_grid_hierarchy_is_acyclic_and_can_be_cut_by_height_or_cluster_count(spark):
    grid = [(x, y) for x in (0, 1, 2, 5, 6, 20) for y in range(4)] + [(0, 0)]
    df, features = create_points_df(spark, grid)
    merges = single_linkage(df, features, "id")
    assert list(to_pandas(merges, "merge_no").height) == [0] + [1] * 21 + [3, 14]
    assert list(to_pandas(cut_hierarchy(df, merges, "id", height=1), "id").cluster) == [
        0
    ] * 12 + [12] * 8 + [20] * 4 + [0]
    assert list(
        to_pandas(cut_hierarchy(df, merges, "id", clusters=2), "id").cluster
    ) == [0] * 20 + [20] * 4 + [0]


def test_partitioned_knn_scratch_data_is_smaller_than_raw_results(spark, at_scale):
    points = np.random.default_rng(1).integers(0, 300, (60_000, 2))
    df, features = create_points_df(spark, points)
    files_before = get_scratch_file_sizes(spark)
    result = knn_join(df, df, features, 9, key="id")
    assert result.where("size(neighbors) = 9").count() == len(points)
    assert scratch_bytes_since(spark, files_before) < 9 * 24 * len(points)


def test_approx_knn_does_not_write_shortlists_to_scratch_storage(spark, at_scale):
    points = np.random.default_rng(7).normal(size=(3_000, 3))
    df, features = create_points_df(spark, points)
    files_before = get_scratch_file_sizes(spark)
    result = approx_knn_self_join(df, features, features[:2], 3, "id", shortlist=150)
    neighbor_ids = [
        [neighbor["id"] for neighbor in neighbors]
        for neighbors in to_pandas(result, "id").neighbors
    ]
    assert scratch_bytes_since(spark, files_before) < 150 * 8 * len(points)
    assert (
        neighbor_ids
        == brute_force.nearest(points, points, 3, np.eye(len(points), dtype=bool))[
            0
        ].tolist()
    )


def test_partitioned_knn_join_matches_brute_force_with_small_query_blocks(
    spark, points, at_scale, monkeypatch
):
    monkeypatch.setattr("tabmine.operators.neighbors._PAIRS_AT_ONCE", 200)
    df, features = create_points_df(spark, points)
    result = to_pandas(knn_join(df, df, features, 9, key="id", apart="id"), "id")
    expected, _ = brute_force.nearest(
        points, points, 9, np.eye(len(points), dtype=bool)
    )
    assert [
        [neighbor["id"] for neighbor in neighbors] for neighbors in result.neighbors
    ] == expected.tolist()


@pytest.mark.parametrize("k", [5, 7, 19, 1_000])
def test_neighbor_count_per_query_block_is_bounded(k):
    assert 0 < k * _Search(k).block_rows < 600_000


def test_closest_only_result_count_is_bounded_by_groups_and_partitions(spark):
    points = np.random.default_rng(8).normal(size=(2_000, 2))
    df, features = create_points_df(spark, points, side=np.arange(2_000) % 4)
    result = knn_join(df, df, features, 1, key="id", apart="side", closest_only=True)
    assert (
        4
        <= result.where("size(neighbors) > 0").count()
        <= 4 * result.rdd.getNumPartitions()
    )


def test_single_linkage_prunes_clusters_beyond_max_height(spark, monkeypatch):
    df, features = create_points_df(spark, [[0], [0.1], [0.4], [0.5], [10], [20], [30]])
    original_search = linkage._shortest_links
    row_counts = []

    def search_spy(points_df, *args):
        row_counts.append(points_df.count())
        return original_search(points_df, *args)

    monkeypatch.setattr(linkage, "_shortest_links", search_spy)
    assert_close(
        to_pandas(single_linkage(df, features, "id", max_height=1), "merge_no").height,
        [0.1, 0.1, 0.3],
    )
    assert row_counts == [7, 4, 4]


def run_home_cell_task(query_points, train_points, search, bounding_boxes):
    """Return the messages emitted by the search task for cell 0, with all given points assigned to that cell."""

    def build_join_side(points, is_left):
        ids = np.arange(len(points))
        columns = {
            "id": ids,
            "tag": np.full(len(ids), NO_TAG),
            "value": ids,
            "point": to_list_array(points),
            "carried": ids,
        }
        routing_keys = dict.fromkeys(["id", "tile", "space", "cell", "right_shard"], 0)
        return routing_keys | {
            "right_shards": 1,
            "is_left": is_left,
            "parcel": serialize_table(pa.table(columns)),
        }

    batches = [
        pa.RecordBatch.from_pylist(
            [build_join_side(query_points, True), build_join_side(train_points, False)]
        )
    ]
    return _search_own_cell(
        search,
        SimpleNamespace(value=bounding_boxes),
        SimpleNamespace(value={}),
        1_000,
        batches,
    )


def test_task_does_not_retain_copy_of_training_rows():
    train_points = np.random.default_rng(9).normal(size=(20_000, 7))
    task = run_home_cell_task(train_points[:10], train_points, _Search(7), {})
    bytes_before = pa.total_allocated_bytes()
    assert (
        max(pa.total_allocated_bytes() for _ in task) - bytes_before
        < train_points.nbytes / 10
    )


def test_task_forwards_queries_in_bounded_batches_regardless_of_fan_out():
    query_points = np.random.default_rng(9).random((2_500, 2))
    bounding_boxes = {0: (np.zeros((64, 2)), np.ones((64, 2)), np.full(64, NO_TAG))}
    task = run_home_cell_task(
        query_points, query_points[:5] + 9, _Search(1, max_distance=0.6), bounding_boxes
    )
    batch_sizes = [
        sum(message.get("size", 0) for message in messages) for messages in task
    ]
    assert sum(batch_sizes) == 63 * len(query_points) and max(batch_sizes) == 1_000


def measure_peak_memory(task):
    tracemalloc.start()
    try:
        assert any([len(messages) for messages in task])
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_is_bounded_for_full_block_with_large_k():
    search = _Search(19)
    points = np.random.default_rng(9).normal(size=(search.block_rows, 8))
    assert measure_peak_memory(run_home_cell_task(points, points, search, {})) < 80e6
