"""Test executor-side kernels against brute-force implementations, using generated inputs with many ties."""

import tracemalloc
from itertools import product
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabmine.kernels import gini
from tabmine.kernels.arrow import with_memory_cleanup
from tabmine.kernels.spatial import PointIndex, prune_duplicate_points
from tabmine.kernels.viterbi import viterbi_decode
from tests import brute_force
from tests.support import assert_close

rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)
property_test_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


def generate_grid_points(rng, num_points, dimensions):
    """Generate points on a grid with random resolution, scale and offset."""
    grid = rng.integers(0, rng.choice([1, 3, 10, 10_000]), (num_points, dimensions))
    return grid * rng.choice([1e-6, 0.1, 1, 1e5]) + rng.choice([0, 1e4])


@property_test_settings
@given(
    rng_strategy,
    st.integers(1, 700),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from([1, 2, 5, 1_000]),
)
def test_nearest_excludes_points_with_same_tag(
    rng, num_points, dimensions, k, num_tags
):
    points = generate_grid_points(rng, num_points, dimensions)
    tags = rng.integers(0, num_tags, num_points)
    retained_idx = prune_duplicate_points(points, np.arange(num_points), tags, k)
    query_idx, neighbor_idx, distances = PointIndex(
        points[retained_idx], retained_idx, tags[retained_idx], leaf_rows=40
    ).nearest(points, tags, np.full(num_points, np.inf), k)
    expected, expected_distances = brute_force.nearest(
        points, points, k, tags[:, None] == tags
    )
    is_valid = np.isfinite(expected_distances)
    assert list(query_idx) == list(np.nonzero(is_valid)[0])
    assert list(retained_idx[neighbor_idx]) == list(expected[is_valid])
    assert_close(distances, expected_distances[is_valid])


@property_test_settings
@given(rng_strategy, st.integers(5, 500))
def test_chebyshev_search_distinguishes_near_duplicates(rng, num_points):
    points = rng.integers(0, 3, (num_points, 2)) + rng.normal(0, 1e-10, (num_points, 2))
    ids = np.arange(num_points)
    distances = PointIndex(points, ids, ids, "chebyshev", leaf_rows=40).nearest(
        points, ids, np.full(num_points, np.inf), 3
    )[2]
    assert list(distances) == list(
        np.sort(np.abs(points[:, None] - points).max(axis=2), axis=1)[:, 1:4].ravel()
    )


@property_test_settings
@given(
    rng_strategy,
    st.sampled_from([1, 7, 60, 300, 1_500]),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_grow_tree_matches_exhaustive_search(rng, num_points, min_leaf, max_depth):
    points = rng.integers(0, rng.choice([1, 2, 4, 8, 60]), (num_points, 3)).astype(
        float
    )
    labels = np.unique(
        (points[:, 0] + rng.integers(0, 3, num_points)) % 4, return_inverse=True
    )[1]
    nodes = gini.grow_tree(
        points,
        labels,
        np.ones(num_points, bool),
        labels.max() + 1,
        "",
        max_depth,
        min_leaf,
    )
    expected = brute_force.fit_gini_tree(points, labels, max_depth, min_leaf)
    assert {
        path: (counts, feature, threshold)
        for path, feature, threshold, counts, _ in nodes
    } == expected


@property_test_settings
@given(rng_strategy, st.integers(2, 5), st.integers(1, 4))
def test_split_purity_in_range_never_exceeds_upper_bound(rng, num_classes, min_leaf):
    labels = np.sort(rng.integers(0, num_classes, 60))[
        np.argsort(np.arange(60) + rng.normal(0, 20, 60))
    ]
    cumulative_counts = np.pad(
        np.eye(num_classes, dtype=int)[:, labels].cumsum(axis=1), [(0, 0), (1, 0)]
    )
    start, end = np.sort(rng.choice(61, 2, replace=False))
    total_counts = cumulative_counts[:, -1]
    prefix_counts = cumulative_counts[:, [start]]
    left_counts = cumulative_counts[
        :, max(start + 1, min_leaf) : min(end, 61 - min_leaf)
    ]
    upper_bound = gini.purity_upper_bound(
        prefix_counts,
        cumulative_counts[:, [end]] - prefix_counts,
        total_counts,
        min_leaf,
    )
    assert (
        gini.split_purity(left_counts, total_counts[:, None] - left_counts)
        <= upper_bound + 1e-9
    ).all()


@property_test_settings
@given(rng_strategy, st.integers(1, 3))
def test_viterbi_decode_matches_exhaustive_search(rng, num_states):
    lengths = rng.integers(1, 6, 4)
    symbols = rng.integers(0, 2, lengths.sum())
    shapes = (4, num_states), (4, num_states, num_states), (4, num_states, 2)
    initial, transition, emission = (
        np.log(rng.choice([1e-12, 0.25, 0.5], shape)) for shape in shapes
    )
    scores, paths = viterbi_decode(
        symbols, lengths, initial, transition, emission, np.full(4, -1)
    )
    for seq_idx, (observations, path) in enumerate(
        zip(*(np.split(flat, lengths.cumsum()[:-1]) for flat in (symbols, paths)))
    ):
        candidates = np.array(
            list(product(range(num_states), repeat=len(observations)))
        )[:, ::-1]
        log_probs = initial[seq_idx][candidates[:, 0]] + emission[seq_idx][
            candidates, observations
        ].sum(axis=1)
        log_probs += transition[seq_idx][candidates[:, :-1], candidates[:, 1:]].sum(
            axis=1
        )
        assert list(path) == list(
            candidates[np.argmax(log_probs >= log_probs.max() - 1e-8)]
        )
        assert_close(scores[seq_idx].max(), log_probs.max())


def test_nearest_prunes_distant_leaves(monkeypatch):
    points = np.random.default_rng(0).normal(size=(20_000, 6))
    ids = np.arange(len(points))
    index = PointIndex(points, ids, ids, leaf_rows=40)
    original_scores, query_counts = index._scores, []

    def spy_scores(queries, *args):
        query_counts.append(len(queries))
        return original_scores(queries, *args)

    monkeypatch.setattr(index, "_scores", spy_scores)
    index.nearest(points[:1_000], ids[:1_000], np.full(1_000, np.inf), 9)
    assert sum(query_counts) < 53 * 1_000


def search_with_peak_memory(points, k, metric):
    """Return each point's k nearest neighbor indices (excluding itself) and the search's peak memory in bytes."""
    ids = np.arange(len(points))
    index = PointIndex(points, ids, ids, metric)
    tracemalloc.start()
    try:
        return (
            index.nearest(points, ids, np.full(len(points), np.inf), k)[1],
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_chebyshev_search_memory_is_bounded_for_near_duplicates():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 12, (20_000, 2)) + rng.normal(0, 1e-10, (20_000, 2))
    neighbor_idx, peak_bytes = search_with_peak_memory(points, 3, "chebyshev")
    assert list(neighbor_idx[:60]) == list(
        np.abs(points[:20, None] - points).max(axis=2).argsort(axis=1)[:, 1:4].ravel()
    )
    assert peak_bytes < 40e6


def test_search_memory_is_bounded_for_dense_1d_clusters():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 50, (10_000, 1)) + rng.normal(0, 1e-5, (10_000, 1))
    neighbor_idx, peak_bytes = search_with_peak_memory(points, 9, "euclidean")
    expected, _ = brute_force.nearest(
        points[:50], points, 9, np.eye(50, len(points), dtype=bool)
    )
    assert list(neighbor_idx[:450]) == list(expected.ravel())
    assert peak_bytes < 80e6


def test_search_memory_overhead_is_bounded_for_large_query_batches():
    points = np.random.default_rng(0).normal(size=(60_000, 3))
    neighbor_idx, peak_bytes = search_with_peak_memory(points, 9, "euclidean")
    expected, _ = brute_force.nearest(
        points[:20], points, 9, np.eye(20, len(points), dtype=bool)
    )
    assert len(neighbor_idx) == 9 * len(points) and list(neighbor_idx[:180]) == list(
        expected.ravel()
    )
    assert peak_bytes < 55e6


def resident_bytes():
    return 1024 * int(
        Path("/proc/self/status").read_text().partition("RssAnon:")[2].split()[0]
    )


def test_memory_cleanup_releases_fragmented_heap_after_task():
    def task():
        arrays = [np.ones(10_000) for _ in range(1_500)]
        yield arrays[::100] + arrays[-1:], resident_bytes()

    [(results, peak_bytes)] = with_memory_cleanup(task())
    assert len(results) == 16 and peak_bytes - resident_bytes() > 60e6
