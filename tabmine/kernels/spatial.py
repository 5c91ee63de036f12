"""Nearest-neighbour search within a single task.

Points are partitioned into a k-d tree by median splits. Queries traverse the tree in batches of nearby points, and
each leaf is compared, by matrix multiplication, with only the queries whose search radius intersects it. The same
traversal routes queries to tasks when the leaves are the partitions of a distributed join.

Every point has an integer *tag*, such as its fold or cluster. A query never matches a point with the same tag.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tabmine.kernels.arrow import group_indices

DISTANCE_DECIMALS = 9
NO_TAG = np.iinfo(np.int64).min
_ROUNDING_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS
_INFINITY_BITS = np.float32(np.inf).view(np.uint32)
_SCORE_BATCH_SIZE = 2**17
_NEIGHBOR_BATCH_SIZE = 2**17
_MAX_DEFERRED_VISITS = 2**21
# Leaves within this fraction of a query's radius are searched first, since they tend to shrink it.
_NEAR_FRACTION = 0.4

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def vector_norms(vectors: np.ndarray, metric: str) -> np.ndarray:
    """Compute ``euclidean`` or ``chebyshev`` norms along the first axis."""
    if metric == "chebyshev":
        return np.abs(vectors).max(axis=0)
    return np.sqrt(np.einsum("d...,d...->...", vectors, vectors))


def median_splits(
    points: np.ndarray, leaf_rows: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Split at the median of the highest-variance axis until no partition exceeds ``leaf_rows`` (at least 2).

    Returns the row indices of each partition, and the axis and threshold of each split in heap order.
    """
    partitions = [np.arange(len(points))]
    axes = []
    thresholds = []
    while max(map(len, partitions)) > leaf_rows:
        children = []
        for rows in partitions:
            axis = points[rows[:: max(1, len(rows) // 128)]].var(axis=0).argmax()
            values = points[rows, axis]
            middle = len(rows) // 2
            order = np.argpartition(values, middle)
            axes.append(axis)
            thresholds.append(values[order[middle]])
            children += [rows[order[:middle]], rows[order[middle:]]]
        partitions = children
    return partitions, np.array(axes, int), np.array(thresholds)


def assign_leaves(
    points: np.ndarray,
    axes: np.ndarray,
    thresholds: np.ndarray,
    is_excluded: Callable | None = None,
) -> np.ndarray:
    """Return each point's ``median_splits`` leaf, taking the sibling branch wherever ``is_excluded(nodes)`` is true."""
    nodes = np.zeros(len(points), int)
    rows = np.arange(len(points))
    for _ in range(len(axes).bit_length()):
        go_right = points[rows, axes[nodes]] >= thresholds[nodes]
        if is_excluded is not None:
            go_right ^= is_excluded(2 * nodes + 1 + go_right)
        nodes = 2 * nodes + 1 + go_right
    return nodes - len(axes)


def prune_duplicate_points(
    points: np.ndarray, ids: np.ndarray, tags: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of rows that can be among any query's ``k`` nearest, breaking ties by smallest id.

    Among duplicate points, keep the first ``k`` per tag and then the first ``2k`` of those, so that ``k`` remain
    whichever tag a query excludes.
    """
    fingerprints = _fingerprints(points)

    def limit_per_group(rows: np.ndarray, groups: np.ndarray, limit: int) -> np.ndarray:
        rows = rows[np.lexsort((ids[rows], groups[rows], fingerprints[rows]))]
        is_boundary = (np.diff(points[rows], axis=0) != 0).any(axis=1) | (
            groups[rows][1:] != groups[rows][:-1]
        )
        positions = np.arange(len(rows))
        return rows[
            positions - np.maximum.accumulate(positions * np.r_[True, is_boundary])
            < limit
        ]

    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    exceeds_k = counts[inverse] > k
    if not exceeds_k.any():
        return np.arange(len(points))
    selected = limit_per_group(
        limit_per_group(np.flatnonzero(exceeds_k), tags, k), np.zeros_like(tags), 2 * k
    )
    return np.concatenate([np.flatnonzero(~exceeds_k), selected])


def deduplicate_queries(
    points: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per run of identical queries, and the inverse mapping from each query to its run."""
    order = np.argsort(_fingerprints(np.column_stack([points, tags % 1_000_003])))
    is_first = np.r_[
        True,
        (np.diff(points[order], axis=0) != 0).any(axis=1)
        | (tags[order][1:] != tags[order][:-1]),
    ]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first[: len(order)]], inverse


def _fingerprints(points: np.ndarray) -> np.ndarray:
    """Hash each point to a scalar. Equal points have equal hashes, and collisions are rare."""
    return (points * np.sqrt(np.arange(2, points.shape[1] + 2))).sum(axis=1)


def min_per_tag(values: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Replace each value with the minimum for its tag."""
    unique_tags, inverse = np.unique(tags, return_inverse=True)
    min_values = np.full(len(unique_tags), np.inf)
    np.minimum.at(min_values, inverse, values)
    return min_values[inverse]


def top_k_indices(
    queries: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` closest pairs, ordered by query, distance and id."""
    keys = _sort_keys(queries, distances)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_tied = np.zeros(len(order), bool)
    is_tied[duplicates] = is_tied[duplicates + 1] = True
    tied = order[is_tied]
    order[is_tied] = tied[np.lexsort((ids[tied], distances[tied], keys[tied]))]
    counts = np.bincount(queries)
    return order[
        np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k
    ]


def merge_query_results(results: Iterable[Pairs]) -> Pairs:
    """Merge the results of disjoint query batches, ordered by query."""
    queries, rows, distances = map(np.concatenate, zip(*results))
    order = np.argsort(queries, kind="stable")
    return queries[order], rows[order], distances[order]


def _sort_keys(queries: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Pack query and distance into integer sort keys. The low 32 bits hold the float32 distance, rounded up."""
    return queries << 32 | np.minimum(
        distances.astype(np.float32).view(np.uint32) + 1, _INFINITY_BITS
    )


class BoxTree:
    """A bounding-box tree over ``median_splits`` partitions. Each node stores its points' common tag, or ``NO_TAG``.

    An empty partition has inverted bounds, from infinity to minus infinity, so no query intersects it.
    """

    def __init__(
        self, lows: np.ndarray, highs: np.ndarray, tags: np.ndarray, metric: str
    ):
        levels = [(lows, highs, tags)]
        while len(tags) > 1:
            lows = np.minimum(lows[::2], lows[1::2])
            highs = np.maximum(highs[::2], highs[1::2])
            tags = np.where(tags[::2] == tags[1::2], tags[::2], NO_TAG)
            levels.insert(0, (lows, highs, tags))
        self.lows, self.highs, self.tags = map(np.concatenate, zip(*levels))
        self.first_leaf = len(self.tags) // 2
        self.metric = metric
        # Upper bound on the difference between a distance and its rounded value.
        self.margin = _ROUNDING_TOLERANCE if metric == "euclidean" else 0.0

    def reached(
        self, points: np.ndarray, tags: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf with its in-range queries and their distances to it. ``radii`` may shrink between yields."""
        stack = [(0, np.arange(len(points)), np.ascontiguousarray(points.T))]
        while stack:
            node, queries, coords = stack.pop()
            if self.lows[node, 0] > self.highs[node, 0]:
                continue
            deltas = np.maximum(coords, self.lows[node][:, None])
            np.minimum(deltas, self.highs[node][:, None], out=deltas)
            deltas -= coords
            distances = vector_norms(deltas, self.metric)
            in_range = distances <= radii[queries]
            if self.tags[node] != NO_TAG:
                in_range &= tags[queries] != self.tags[node]
            selected = np.flatnonzero(in_range)
            if len(selected) and node >= self.first_leaf:
                yield node - self.first_leaf, queries[selected], distances[selected]
            elif len(selected):
                queries = queries[selected]
                coords = coords.take(selected, axis=1)
                stack += [
                    (2 * node + 2, queries, coords),
                    (2 * node + 1, queries, coords),
                ]


class _Queries(NamedTuple):
    """Query points with their tags, and search radii that shrink in place as neighbours are found."""

    points: np.ndarray
    tags: np.ndarray
    radii: np.ndarray


class _Candidates(NamedTuple):
    """Candidate (query, row) pairs with lower and upper bounds on their distance."""

    queries: np.ndarray
    rows: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


class _Leaf(NamedTuple):
    """A leaf's precomputed scoring matrix and maximum squared norm, both relative to ``origin``."""

    origin: np.ndarray
    factors: np.ndarray
    spread: float


class PointIndex:
    """A nearest-neighbour index over a non-empty set of points with ids and tags.

    Euclidean distances are rounded to nine decimals, so that ties do not depend on summation order.
    """

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        tags: np.ndarray,
        metric: str = "euclidean",
        leaf_rows: int = 512,
    ):
        self.points = points
        self.ids = ids
        self.tags = tags
        self.metric = metric
        self.leaves, self.axes, self.thresholds = median_splits(points, leaf_rows)
        order = np.concatenate(self.leaves)
        starts = np.cumsum([0, *map(len, self.leaves[:-1])])
        lows, highs = (
            ufunc.reduceat(points[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        min_tags, max_tags = (
            ufunc.reduceat(tags[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        self.tree = BoxTree(
            lows, highs, np.where(min_tags == max_tags, min_tags, NO_TAG), metric
        )
        self.margin = self.tree.margin
        self._prepared: dict[int, _Leaf] = {}

    def nearest(
        self,
        points: np.ndarray,
        tags: np.ndarray,
        radii: np.ndarray,
        k: int,
        per_tag: bool = False,
    ) -> Pairs:
        """Return ``(query, row, distance)`` for up to ``k`` nearest rows per query, ordered by query, distance and id.

        Rows outside a query's radius or with the same tag are skipped. With ``per_tag``, a result may be omitted
        unless it is the closest across all queries with that tag.
        """
        batch = _Queries(points, tags, radii + self.margin)

        def has_only_own_tag(nodes: np.ndarray) -> np.ndarray:
            return (self.tree.tags[nodes] == tags) & (tags != NO_TAG)

        query_leaves = assign_leaves(
            points, self.axes, self.thresholds, has_only_own_tag
        )
        batch_size = max(_NEIGHBOR_BATCH_SIZE // k, 1)
        if per_tag or len(points) <= batch_size:
            return self._search(batch, query_leaves, k, per_tag)
        # Search in batches, as candidates use several times the memory of results. Sort by leaf to preserve locality.
        results = []
        for indices in np.array_split(
            np.argsort(query_leaves, kind="stable"), math.ceil(len(points) / batch_size)
        ):
            queries, *matches = self._search(
                _Queries(*(column[indices] for column in batch)),
                query_leaves[indices],
                k,
            )
            results.append((indices[queries], *matches))
        return merge_query_results(results)

    def _search(
        self, batch: _Queries, query_leaves: np.ndarray, k: int, per_tag: bool = False
    ) -> Pairs:
        """Run ``nearest`` for one batch: search each query's assigned leaf, then traverse the tree once."""
        points, tags, _ = batch
        candidates = []

        def visit(leaves: Iterable[tuple[int, np.ndarray]]) -> None:
            n_unpruned = 0
            for leaf, leaf_queries in leaves:
                for chunk in self._compare(leaf, leaf_queries, batch, k):
                    candidates.append(chunk)
                    n_unpruned += len(chunk.rows)
                    if n_unpruned > 2 * k * len(points):
                        candidates[:] = [self._sift(candidates, batch, k)]
                        n_unpruned = 0
            if len(candidates) > 1 or n_unpruned:
                candidates[:] = [self._sift(candidates, batch, k)]
            if per_tag:
                batch.radii[:] = min_per_tag(batch.radii, tags)

        traversal = self.tree.reached(*batch)
        deferred = []

        def iter_near_leaves() -> Iterator[tuple[int, np.ndarray]]:
            n_deferred = 0
            for leaf, leaf_queries, dists in traversal:
                is_unvisited = query_leaves[leaf_queries] != leaf
                is_near = dists <= _NEAR_FRACTION * batch.radii[leaf_queries]
                far_indices = np.flatnonzero(is_unvisited & ~is_near)
                deferred.append((leaf, leaf_queries[far_indices], dists[far_indices]))
                yield leaf, leaf_queries[is_unvisited & is_near]
                n_deferred += len(far_indices)
                if n_deferred > _MAX_DEFERRED_VISITS:
                    return

        visit(group_indices(query_leaves))
        visit(iter_near_leaves())
        while deferred:
            visit(
                (leaf, leaf_queries[dists <= batch.radii[leaf_queries]])
                for leaf, leaf_queries, dists in deferred
            )
            deferred.clear()
            visit(iter_near_leaves())

        [(queries, rows, _, _)] = candidates
        distances = self.distances(points[queries], rows)
        top_k = top_k_indices(queries, distances, self.ids[rows], k)
        return queries[top_k], rows[top_k], distances[top_k]

    def within(self, points: np.ndarray, radius: float) -> Iterator[Pairs]:
        """Yield ``(query, row, distance)`` for every row within ``radius`` of a query, in batches of bounded size."""
        batch = _Queries(
            points,
            np.full(len(points), NO_TAG),
            np.full(len(points), radius + self.margin),
        )
        for leaf, leaf_queries, _ in self.tree.reached(*batch):
            for queries, rows, _, _ in self._compare(leaf, leaf_queries, batch):
                distances = self.distances(points[queries], rows)
                in_range = distances <= radius
                yield queries[in_range], rows[in_range], distances[in_range]

    def distances(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the distance from each point to the corresponding indexed row in ``rows``."""
        distances = vector_norms(
            (points - self.points.take(rows, axis=0)).T, self.metric
        )
        return distances.round(DISTANCE_DECIMALS) if self.margin else distances

    def _compare(
        self, leaf: int, query_ids: np.ndarray, batch: _Queries, k: int | None = None
    ) -> Iterator[_Candidates]:
        """Yield candidate pairs of the given queries and the leaf's rows that may lie within the search radii.

        If the leaf alone has many candidates, first shrink each radius to the ``k``-th smallest distance in the leaf.
        """
        points, tags, radii = batch
        rows = self.leaves[leaf]
        has_tags = tags[0] != NO_TAG
        chunk_size = _SCORE_BATCH_SIZE // len(rows)
        for start in range(0, len(query_ids), chunk_size):
            queries = query_ids[start : start + chunk_size]
            if self.metric == "chebyshev":
                yield self._compare_exactly(queries, rows, batch, k)
                continue
            scores, offsets, errors = self._scores(
                points.take(queries, axis=0), leaf, radii[queries]
            )
            hits = scores <= 0
            if k is not None and np.count_nonzero(hits) > 3 * k * len(queries):
                if has_tags:
                    np.putmask(scores, tags[queries, None] == self.tags[rows], np.inf)
                kth = np.partition(scores, k - 1, axis=1)[:, k - 1] + offsets
                radii[queries] = np.minimum(
                    radii[queries], np.sqrt(np.abs(kth + errors)) + self.margin
                )
                hits = (
                    scores
                    <= (radii[queries] ** 2 + errors - offsets).astype(scores.dtype)[
                        :, None
                    ]
                )
            q_idx, row_idx = np.divmod(_sparse_flatnonzero(hits), len(rows))
            if has_tags:
                eligible = tags[queries[q_idx]] != self.tags[rows[row_idx]]
                q_idx = q_idx[eligible]
                row_idx = row_idx[eligible]
            sq_distances = scores[q_idx, row_idx] + offsets[q_idx]
            lower = np.sqrt(np.maximum(sq_distances - errors[q_idx], 0))
            yield _Candidates(
                queries[q_idx],
                rows[row_idx],
                lower,
                np.sqrt(np.abs(sq_distances + errors[q_idx])),
            )

    def _compare_exactly(
        self, queries: np.ndarray, rows: np.ndarray, batch: _Queries, k: int | None
    ) -> _Candidates:
        """Find candidates by exact distance, which distinguishes even tightly clustered points in a wide leaf."""
        points, tags, radii = batch
        distances = vector_norms(
            points[queries].T.copy()[:, :, None] - self.points[rows].T.copy()[:, None],
            self.metric,
        )
        eligible = (tags[queries, None] != self.tags[rows]) | (tags[0] == NO_TAG)
        if k is not None and len(rows) >= k:
            kth = np.partition(np.where(eligible, distances, np.inf), k - 1, axis=1)[
                :, k - 1
            ]
            radii[queries] = np.minimum(radii[queries], kth)
        q_idx, row_idx = np.divmod(
            _sparse_flatnonzero(eligible & (distances <= radii[queries, None])),
            len(rows),
        )
        return _Candidates(
            queries[q_idx],
            rows[row_idx],
            distances[q_idx, row_idx],
            distances[q_idx, row_idx],
        )

    def _scores(
        self, points: np.ndarray, leaf: int, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute a fast approximate score per pair, and an offset and error bound per query.

        A score is positive only outside the query's radius. Score plus offset is the squared distance, within the bound.
        """
        origin, factors, max_sq_norm = self._prepared.get(leaf) or self._prepare(leaf)
        shifted = points - origin
        sq_norms = np.einsum("qd,qd->q", shifted, shifted)
        max_sq_distances = 2 * (sq_norms + max_sq_norm)
        dtype = np.float32 if max_sq_distances.max() < 1e30 else np.float64
        errors = (points.shape[1] + 8) * float(np.finfo(dtype).eps) * max_sq_distances
        offsets = np.minimum(radii**2, max_sq_distances) + errors
        query_factors = np.ones((len(points), len(factors)), dtype)
        query_factors[:, :-2] = shifted
        query_factors[:, -1] = sq_norms - offsets
        return query_factors @ factors.astype(dtype), offsets, errors

    def _prepare(self, leaf: int) -> _Leaf:
        leaf_points = self.points.take(self.leaves[leaf], axis=0)
        shifted = leaf_points - leaf_points[0]
        sq_norms = np.einsum("rd,rd->r", shifted, shifted)
        factors = np.ascontiguousarray(
            np.vstack([-2 * shifted.T, sq_norms, np.ones(len(sq_norms))])
        )
        self._prepared[leaf] = _Leaf(leaf_points[0].copy(), factors, sq_norms.max())
        return self._prepared[leaf]

    def _sift(
        self, candidates: list[_Candidates], batch: _Queries, k: int
    ) -> _Candidates:
        """Shrink each radius to the ``k``-th smallest upper bound so far, and prune the candidates outside it.

        If the bounds are too loose to limit a query to ``2k`` candidates, select its top ``k`` by exact distance.
        """
        radii = batch.radii
        queries, rows, lower, upper = map(np.concatenate, zip(*candidates))
        sorted_upper = (
            np.sort(_sort_keys(queries, upper)).astype(np.int32).view(np.float32)
        )
        counts = np.bincount(queries, minlength=len(radii))
        queries_with_k = np.flatnonzero(counts >= k)
        kth = sorted_upper[(np.cumsum(counts) - counts)[queries_with_k] + k - 1].astype(
            float
        )
        radii[queries_with_k] = np.minimum(radii[queries_with_k], kth + self.margin)
        selected = np.flatnonzero(lower <= radii[queries])
        exceeds_limit = (np.bincount(queries[selected]) > 2 * k)[queries[selected]]
        if exceeds_limit.any():
            to_refine = selected[exceeds_limit]
            lower[to_refine] = upper[to_refine] = self.distances(
                batch.points[queries[to_refine]], rows[to_refine]
            )
            top_k = top_k_indices(
                queries[to_refine], upper[to_refine], self.ids[rows[to_refine]], k
            )
            selected = np.concatenate([selected[~exceeds_limit], to_refine[top_k]])
        return _Candidates(
            queries[selected], rows[selected], lower[selected], upper[selected]
        )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse boolean mask, skipping false values eight at a time."""
    mask = mask.ravel()
    n_aligned = len(mask) // 8 * 8
    words = mask[:n_aligned].view(np.uint64)
    word_idx = np.flatnonzero(words != 0)
    byte_idx = np.flatnonzero(words[word_idx].view(bool))
    return np.concatenate(
        [
            word_idx[byte_idx >> 3] << 3 | byte_idx & 7,
            n_aligned + np.flatnonzero(mask[n_aligned:]),
        ]
    )
