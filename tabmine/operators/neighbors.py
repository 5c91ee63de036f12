"""Exact nearest-neighbour and radius joins.

A training table within the broadcast threshold is broadcast to the query tasks. A larger one is partitioned
into spatial cells: each query first searches its home cell, which bounds the distance to its neighbours, and
then only the other cells within that bound. Skewed cells are sharded on both sides of the join, and duplicate
points that can never be selected are dropped before any shuffle. Rows and results pass between stages as
compressed chunks, and a task deserializes one block of queries at a time.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tabmine.functions import sql
from tabmine.kernels.arrow import (
    BLOCK_ROWS,
    rebatch,
    group_indices,
    to_matrix,
    serialize_table,
    to_ragged_array,
    with_memory_cleanup,
    deserialize_batches,
)
from tabmine.kernels.spatial import (
    DISTANCE_DECIMALS,
    NO_TAG,
    BoxTree,
    Pairs,
    PointIndex,
    merge_query_results,
    top_k_indices,
    deduplicate_queries,
    prune_duplicate_points,
    min_per_tag,
)
from tabmine.operators.cells import (
    CHUNK_SCHEMA,
    Cells,
    build_cell_chunks,
    as_arrays,
    int_column_or_default,
    to_point_table,
    cells_within_radius,
    rows_by_space,
    materialize_chunks,
    split_queries_and_points,
)
from tabmine.operators.columns import drop_incomplete_rows
from tabmine.operators.joins import get_broadcast_threshold, lookup_join
from tabmine.operators.summaries import task_count
from tabmine.session import materialize_checkpoint

NEIGHBORS_TYPE = "array<struct<distance:double,id:bigint,value:bigint>>"
_HELPER_COLUMNS = ["_space", "_tag", "_point", "_proxy"]
_PAIRS_AT_ONCE = 2**19
# Message kinds. The "party" column identifies a block of queries from one cell. Queries resolved in their home cell
# are final (_ANSWERED). The rest keep a partial result (_WAITING) and are replicated to other cells (_TRAVELLING),
# whose candidates (_OFFERED) are then merged into that result.
_ANSWERED, _WAITING, _TRAVELLING, _OFFERED = range(4)
_MESSAGE_SCHEMA = pa.schema(
    [*CHUNK_SCHEMA, ("kind", pa.int32()), ("party", pa.int64())]
)


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    key: str,
    value: str | None = None,
    by: str | None = None,
    apart: str | None = None,
    metric: str = "euclidean",
    max_distance: float = math.inf,
    closest_only: bool = False,
) -> DataFrame:
    """Add ``neighbors``: the ``k`` nearest training rows as ``(distance, id, value)``, nearest first.

    Euclidean distances are rounded to nine decimals, and ties are broken by the smaller key. A row with a missing
    feature has no neighbours and is never returned as one.

    Args:
        key: integer column of ``train`` that is reported as ``id``.
        value: integer column of ``train`` to return with each neighbour, such as a class label.
        by: column of both tables that indexes a few independent searches from 0, to run them in one job.
        apart: integer column of both tables; rows with the same value are never paired. Pass the key to exclude
            self-matches, or a fold number to search the other folds.
        metric: ``euclidean`` or ``chebyshev``.
        max_distance: rows beyond this distance are excluded.
        closest_only: only the closest pair of each ``apart`` group is needed; others may be omitted.
    """
    if k < 1 or metric not in ("euclidean", "chebyshev"):
        raise ValueError(
            f"Need k of at least 1 and a known metric, not k={k} and {metric!r}."
        )
    search = _Search(k, metric, max_distance, closest_only)
    train = to_point_table(train, features, key, value, by, apart)
    query_df = queries.selectExpr(
        "*",
        f"{int_column_or_default(by, 0, 'INT')} AS _space",
        f"{int_column_or_default(apart, NO_TAG)} AS _tag",
        f"{sql.feature_array(features)} AS _point",
    )
    return _dispatch_knn_join(query_df, train, search, len(features))


def _dispatch_knn_join(
    query_df: DataFrame,
    train: DataFrame,
    search: "_Search",
    dimensions: int,
    proxies: int = 0,
) -> DataFrame:
    """Replace the queries' helper columns with ``neighbors``, choosing a broadcast or partitioned join by training size."""
    both_sides = train.selectExpr("space", "TRUE AS trains").union(
        query_df.selectExpr("_space", "FALSE")
    )
    sizes = both_sides.selectExpr(
        "count_if(trains)", "count_if(NOT trains)", "coalesce(max(space), 0) + 1"
    )
    train_rows, query_rows, num_spaces = sizes.first()
    if train_rows <= max_broadcast_rows(train, dimensions + proxies):
        return _search_broadcast(query_df, train, search, query_rows, num_spaces)
    return _search_cells(
        query_df, Cells.cut(train, train_rows, dimensions, search.k), search
    )


def max_broadcast_rows(df: DataFrame, dimensions: int) -> int:
    """Return the maximum number of training rows that ``knn_join`` broadcasts instead of partitioning into cells."""
    return get_broadcast_threshold(df) // (8 * (dimensions + 3))


def approx_knn_self_join(
    df: DataFrame,
    features: Sequence[str],
    proxies: Sequence[str],
    k: int,
    key: str,
    shortlist: int,
    slack: float = 0.0,
) -> DataFrame:
    """Return the key and approximate ``k`` nearest ``neighbors`` of each complete row that has any, excluding itself.

    At every rank the distance is at most ``1 + slack`` times the true one, regardless of table size. With zero slack
    the result does not depend on the table's partitioning or on the join strategy.

    Pruning is far more effective in fewer dimensions, so the ``shortlist`` nearest rows by the ``proxies`` are found
    first and re-ranked by true distance. Proxy distances must never exceed true ones, as holds for principal
    components. The proxy distance of the last candidate is then a lower bound for all rows outside the shortlist.
    Where that does not guarantee the error bound, the row falls back to an exact search on all features. All this
    runs in the task of the row's home cell, so shortlists are never shuffled. Other cells within the search radius
    are searched exactly.
    """
    if k < 1 or slack < 0:
        raise ValueError(
            f"Need k of at least 1 and a slack that is not negative, not k={k} and {slack}."
        )
    points_df = drop_incomplete_rows(df, features).selectExpr(
        "0 AS space",
        f"{int_column_or_default(key, 0)} AS id",
        f"{int_column_or_default(key, 0)} AS tag",
        "0L AS value",
        f"{sql.feature_array(features)} AS point",
        f"{sql.feature_array(proxies)} AS proxy",
        f"{sql.quoted(key)} AS own_key",
    )
    query_df = points_df.select("own_key", "space", "tag", "point", "proxy").toDF(
        "own_key", *_HELPER_COLUMNS
    )
    search = _Search(k, shortlist=max(shortlist, k), slack=slack)
    neighbors_df = _dispatch_knn_join(
        query_df, points_df.drop("own_key"), search, len(features), len(proxies)
    ).where("size(neighbors) > 0")
    neighbors_expr = "transform(neighbors, peer -> named_struct('distance', peer.distance, 'id', peer.id))"
    return neighbors_df.selectExpr("own_key", neighbors_expr).toDF(key, "neighbors")


def radius_join(
    df: DataFrame, features: Sequence[str], radius: float, key: str
) -> DataFrame:
    """Return ``(id_a, id_b, distance)`` for all pairs within a Euclidean ``radius``, with ``id_a <= id_b``.

    Every complete row pairs with itself. Only qualifying pairs are materialised, and each only once:
    a row searches its home cell and cells with a higher ID.
    """
    points_df = to_point_table(drop_incomplete_rows(df, features), features, key)
    cells = Cells.cut(points_df, points_df.count(), len(features))
    boxes, chunk_rows = cells.boxes, cells.parcel_rows

    def route_queries(batches):
        for batch in batches:
            tree = BoxTree(*boxes.value[0], "euclidean")
            for home_cell, chunk in zip(
                batch["cell"].to_pylist(), deserialize_batches(batch["parcel"])
            ):
                chunk = pa.table(chunk).append_column(
                    "home", pa.array(np.full(len(chunk), home_cell))
                )
                for cell, query_indices in cells_within_radius(
                    tree, chunk, np.full(len(chunk), radius)
                ):
                    if cell >= home_cell:
                        yield pa.RecordBatch.from_pylist(
                            list(
                                build_cell_chunks(
                                    chunk, 0, query_indices, cell, chunk_rows
                                )
                            ),
                            CHUNK_SCHEMA,
                        )

    def find_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = list(batches)
        query_blocks, cell_points = split_queries_and_points(tile, BLOCK_ROWS)
        if cell_points is None:
            return
        points, ids, tags, _ = as_arrays(cell_points)
        index = PointIndex(points, ids, tags)
        for queries in query_blocks:
            query_ids = queries["id"].to_numpy()
            is_cross_cell = queries["home"].to_numpy() != tile[0]["cell"][0].as_py()
            for query_indices, point_indices, distances in index.within(
                to_matrix(queries["point"]), radius
            ):
                dedup_mask = is_cross_cell[query_indices] | (
                    query_ids[query_indices] <= ids[point_indices]
                )
                min_ids, max_ids = np.sort(
                    [
                        query_ids[query_indices[dedup_mask]],
                        ids[point_indices[dedup_mask]],
                    ],
                    axis=0,
                )
                yield pa.record_batch(
                    {
                        "id_a": min_ids,
                        "id_b": max_ids,
                        "distance": distances[dedup_mask],
                    }
                )

    query_chunks = materialize_chunks(
        cells.parcels.mapInArrow(route_queries, from_arrow_schema(CHUNK_SCHEMA))
    )
    return cells.meet(query_chunks).applyInArrow(
        find_pairs, "id_a long, id_b long, distance double"
    )


@dataclass(frozen=True)
class _Search:
    """Search parameters shared by all queries."""

    k: int
    metric: str = "euclidean"
    max_distance: float = math.inf
    closest_only: bool = False
    shortlist: int = 0
    slack: float = 0.0

    @property
    def block_rows(self) -> int:
        """Number of queries a task processes at once; decreases as each query needs more neighbours."""
        return min(math.ceil(_PAIRS_AT_ONCE / max(self.k, self.shortlist)), BLOCK_ROWS)


class _NeighborSearcher:
    """Nearest-neighbour search over the training rows of a single task."""

    def __init__(self, search: _Search, rows: pa.Table | None):
        self.search = search
        self.index = None
        if rows is not None and len(rows):
            points, ids, tags, values = as_arrays(rows)
            retained_rows = prune_duplicate_points(points, ids, tags, search.k)
            self.index = PointIndex(
                points[retained_rows],
                ids[retained_rows],
                tags[retained_rows],
                search.metric,
            )
            self.values = values[retained_rows]
            self.proxies = (
                to_matrix(rows["proxy"])[retained_rows] if search.shortlist else None
            )

    @cached_property
    def proxy_index(self) -> PointIndex:
        return PointIndex(self.proxies, self.index.ids, self.index.tags)

    def answer(
        self,
        points: np.ndarray,
        tags: np.ndarray,
        radii: np.ndarray | None = None,
        proxies: np.ndarray | None = None,
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's neighbours and the radius within which other rows could still improve the result."""
        unique_indices, inverse_indices = deduplicate_queries(points, tags)
        radii = (
            np.full(len(unique_indices), float(self.search.max_distance))
            if radii is None
            else radii[unique_indices]
        )
        proxies = None if proxies is None else proxies[unique_indices]
        query_indices, distances, ids, values = self._nearest(
            points[unique_indices], tags[unique_indices], radii, proxies
        )
        counts = np.bincount(query_indices, minlength=len(unique_indices))
        has_k_neighbors = counts == self.search.k
        radii[has_k_neighbors] = distances[np.cumsum(counts)[has_k_neighbors] - 1]
        if self.search.closest_only:
            radii = min_per_tag(radii, tags[unique_indices])
        neighbors = pa.StructArray.from_arrays(
            [distances, ids, values], ["distance", "id", "value"]
        )
        return (
            to_ragged_array(neighbors, counts).take(inverse_indices),
            radii[inverse_indices],
        )

    def _nearest(
        self,
        points: np.ndarray,
        tags: np.ndarray,
        radii: np.ndarray,
        proxies: np.ndarray | None,
    ) -> tuple[np.ndarray, ...]:
        search = self.search
        valid_indices = np.flatnonzero(np.isfinite(points).all(axis=1))
        if self.index is None or not len(valid_indices):
            empty = np.empty(0, np.int64)
            return empty, np.empty(0), empty, empty
        if proxies is None or not (
            np.isfinite(proxies).all() and np.isfinite(self.proxies).all()
        ):
            pairs = self.index.nearest(
                points[valid_indices],
                tags[valid_indices],
                radii[valid_indices],
                search.k,
                search.closest_only,
            )
        else:
            pairs = self._by_shortlist(
                points[valid_indices], tags[valid_indices], proxies[valid_indices]
            )
        query_indices, rows, distances = pairs
        in_range = distances <= search.max_distance
        if search.closest_only:
            in_range &= distances <= min_per_tag(
                distances, tags[valid_indices[query_indices]]
            )
        return (
            valid_indices[query_indices[in_range]],
            distances[in_range],
            self.index.ids[rows[in_range]],
            self.values[rows[in_range]],
        )

    def _by_shortlist(
        self, points: np.ndarray, tags: np.ndarray, proxies: np.ndarray
    ) -> Pairs:
        """Re-rank proxy candidates by true distance, falling back to exact search if a closer or tied row may be missed."""
        search, index = self.search, self.index
        query_indices, rows, proxy_distances = self.proxy_index.nearest(
            proxies, tags, np.full(len(points), np.inf), search.shortlist
        )
        # A shortlist that is not full already contains all other rows, so its bound is infinite.
        lower_bounds = _kth_distances(
            query_indices, proxy_distances, search.shortlist, len(points)
        )
        distances = index.distances(points[query_indices], rows)
        top_k = top_k_indices(query_indices, distances, index.ids[rows], search.k)
        radii = _kth_distances(
            query_indices[top_k], distances[top_k], search.k, len(points)
        )
        needs_fallback = radii + index.margin > (1 + search.slack) * lower_bounds
        accepted = top_k[~needs_fallback[query_indices[top_k]]]
        results = [(query_indices[accepted], rows[accepted], distances[accepted])]
        if needs_fallback.any():
            fallback_indices, *fallback_matches = index.nearest(
                points[needs_fallback],
                tags[needs_fallback],
                radii[needs_fallback],
                search.k,
            )
            results.append(
                (np.flatnonzero(needs_fallback)[fallback_indices], *fallback_matches)
            )
        return merge_query_results(results)


def _kth_distances(
    query_indices: np.ndarray, distances: np.ndarray, k: int, query_count: int
) -> np.ndarray:
    """Return each query's ``k``-th distance from sorted pairs, or infinity if it has fewer than ``k``."""
    counts = np.bincount(query_indices, minlength=query_count)
    kth_distances = np.full(query_count, np.inf)
    kth_distances[counts == k] = distances[np.cumsum(counts)[counts == k] - 1]
    return kth_distances


def _search_broadcast(
    query_df: DataFrame,
    train: DataFrame,
    search: _Search,
    query_rows: int,
    num_spaces: int,
) -> DataFrame:
    """Run a broadcast kNN join. The training table must already be known to fit the broadcast threshold."""
    spark = query_df.sparkSession
    train_broadcast = spark.sparkContext.broadcast(rows_by_space(train.toArrow()))
    helper_columns = [name for name in query_df.columns if name in _HELPER_COLUMNS]

    def search_partition(batches):
        get_searcher = cache(
            lambda space: _NeighborSearcher(search, train_broadcast.value.get(space))
        )
        for block in rebatch(batches, search.block_rows):
            for space, rows in group_indices(block["_space"].to_numpy()):
                queries = block.take(rows)
                proxies = to_matrix(queries["_proxy"]) if search.shortlist else None
                neighbors, _ = get_searcher(space).answer(
                    to_matrix(queries["_point"]),
                    queries["_tag"].to_numpy(),
                    proxies=proxies,
                )
                yield from queries.drop_columns(helper_columns).append_column(
                    "neighbors", neighbors
                ).to_batches()

    # mapInArrow does not support column names with dots, so temporarily rename the caller's columns by position.
    passthrough_columns = query_df.drop(*_HELPER_COLUMNS).columns
    renamed_df = query_df.toDF(
        *(f"_{i}" for i in range(len(passthrough_columns))), *helper_columns
    )
    schema = (
        renamed_df.drop(*_HELPER_COLUMNS)
        .withColumn("neighbors", lit(None).cast(NEIGHBORS_TYPE))
        .schema
    )
    # Assign each search space a contiguous range of partitions, so that each task builds few indexes.
    num_partitions = task_count(spark, query_rows, min_task_rows=500)
    partition_expr = f"INT((_space * {num_partitions}L + pmod(xxhash64(spark_partition_id(), _point), {num_partitions})) DIV {num_spaces})"
    repartitioned_df = renamed_df.repartitionById(num_partitions, expr(partition_expr))
    return repartitioned_df.mapInArrow(
        lambda rows: with_memory_cleanup(search_partition(rows)), schema
    ).toDF(*passthrough_columns, "neighbors")


def _search_cells(query_df: DataFrame, cells: Cells, search: _Search) -> DataFrame:
    """Run a spatially partitioned kNN join, which supports a training table of any size."""
    boxes = cells.boxes
    samples = cells.samples
    chunk_rows = cells.parcel_rows
    queries = query_df.selectExpr(
        "_space AS space",
        "_tag AS tag",
        "_point AS point",
        *(["_proxy AS proxy"] if search.shortlist else []),
        f"struct({', '.join(map(sql.quoted, query_df.drop(*_HELPER_COLUMNS).columns))}) AS carried",
    )
    schema = queries.selectExpr(
        "carried", f"CAST(NULL AS {NEIGHBORS_TYPE}) AS neighbors"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def search_home_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for messages in with_memory_cleanup(
            _search_own_cell(search, boxes, samples, chunk_rows, list(tile))
        ):
            yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)

    def search_other_tile(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for messages in with_memory_cleanup(
            _search_other_cell(replace(search, shortlist=0), tile)
        ):
            yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)

    def merge_results(messages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from with_memory_cleanup(
            _merge_candidates(messages, search.k).cast(arrow_schema).to_batches()
        )

    def deserialize_results(batches):
        return (
            chunk.cast(arrow_schema)
            for batch in batches
            for chunk in deserialize_batches(batch["parcel"])
        )

    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    home_cell_df = materialize_chunks(
        cells.meet(cells.by_home(queries)).applyInArrow(
            search_home_tile, message_schema
        )
    )
    cross_cell_df = cells.meet(
        home_cell_df.where(f"kind = {_TRAVELLING}")
    ).applyInArrow(search_other_tile, message_schema)
    pending_df = (
        home_cell_df.where(f"kind IN ({_WAITING}, {_OFFERED})")
        .drop("id")
        .union(cross_cell_df)
    )
    resolved_df = (
        home_cell_df.where(f"kind = {_ANSWERED}")
        .select("parcel")
        .mapInArrow(deserialize_results, schema)
    )
    return resolved_df.union(
        pending_df.groupBy("party").applyInArrow(merge_results, schema)
    ).select("carried.*", "neighbors")


def _load_tile(
    search: _Search, tile: Iterable[pa.RecordBatch]
) -> tuple[Iterator[pa.Table], _NeighborSearcher]:
    """Return a tile's query blocks and a searcher, which holds the only deserialized copy of the training rows."""
    query_blocks, cell_points = split_queries_and_points(tile, search.block_rows)
    return query_blocks, _NeighborSearcher(search, cell_points)


def _search_own_cell(
    search: _Search,
    boxes: Broadcast,
    samples: Broadcast,
    chunk_rows: int,
    tile: list[pa.RecordBatch],
) -> Iterator[list[dict]]:
    """Search the queries' home cell, and forward them to the cells that could contain closer neighbours."""
    tile_id, space, home_cell, shard, num_shards = (
        tile[0][name][0].as_py()
        for name in ("tile", "space", "cell", "right_shard", "right_shards")
    )
    query_blocks, searcher = _load_tile(search, tile)
    get_sample_searcher = cache(
        lambda: _NeighborSearcher(search, samples.value.get(space))
    )
    for block_id, queries in enumerate(query_blocks, start=(tile_id - shard) << 32):
        points = to_matrix(queries["point"])
        tags = queries["tag"].to_numpy()
        positions = np.arange(len(queries))
        neighbors, radii = searcher.answer(
            points,
            tags,
            proxies=to_matrix(queries["proxy"]) if search.shortlist else None,
        )
        results = pa.table(
            {"place": positions, "carried": queries["carried"], "neighbors": neighbors}
        )
        # A query is replicated to every shard of a skewed cell but must be forwarded only once, by shard 0.
        if shard:
            yield _encode_message(_OFFERED, block_id, results.drop_columns("carried"))
            continue

        is_final = np.full(len(queries), num_shards == 1)
        if space in boxes.value:
            unbounded = np.isinf(radii)
            if unbounded.any():
                _, radii[unbounded] = get_sample_searcher().answer(
                    points[unbounded], tags[unbounded]
                )
            query_keys = {
                "party": np.full(len(positions), block_id),
                "place": positions,
            }
            outgoing_queries = pa.table(
                {**query_keys, "tag": tags, "point": queries["point"], "radius": radii}
            )
            for cell, query_indices in cells_within_radius(
                BoxTree(*boxes.value[space], search.metric), queries, radii
            ):
                if cell != home_cell:
                    is_final[query_indices] = False
                    for chunk in build_cell_chunks(
                        outgoing_queries, space, query_indices, cell, chunk_rows
                    ):
                        yield [chunk | {"kind": _TRAVELLING}]
        should_emit = (neighbors.value_lengths().to_numpy() > 0) | (
            not search.closest_only
        )
        yield _encode_message(
            _ANSWERED,
            block_id,
            results.drop_columns("place").filter(is_final & should_emit),
        )
        yield _encode_message(_WAITING, block_id, results.filter(~is_final))


def _search_other_cell(
    search: _Search, tile: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    """Yield a cell's candidate neighbours within the radius of each forwarded query."""
    query_blocks, searcher = _load_tile(search, tile)
    for queries in query_blocks:
        tags, radii, block_ids = (
            queries[name].to_numpy() for name in ("tag", "radius", "party")
        )
        neighbors, _ = searcher.answer(to_matrix(queries["point"]), tags, radii)
        candidates = pa.table({"place": queries["place"], "neighbors": neighbors})
        matched_indices = np.flatnonzero(neighbors.value_lengths().to_numpy())
        for block_id, rows in group_indices(block_ids[matched_indices]):
            yield _encode_message(
                _OFFERED, block_id, candidates.take(matched_indices[rows])
            )


def _merge_candidates(messages: Iterator[pa.RecordBatch], k: int) -> pa.Table:
    """Return a block's pending queries, each with the ``k`` nearest of all its candidate neighbours."""
    pending_batches = []

    def iter_candidates() -> Iterator[pa.RecordBatch]:
        for batch in messages:
            for chunk in deserialize_batches(batch["parcel"]):
                if "carried" in chunk.column_names:
                    pending_batches.append(chunk)
                neighbors = chunk["neighbors"]
                positions = chunk["place"].take(neighbors.value_parent_indices())
                yield pa.RecordBatch.from_struct_array(
                    neighbors.flatten()
                ).append_column("place", positions)

    def select_top_k(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        pairs = pa.Table.from_batches(batches)
        columns = {name: pairs[name].to_numpy() for name in pairs.column_names}
        indices = top_k_indices(columns["place"], columns["distance"], columns["id"], k)
        return pa.record_batch(
            {name: values[indices] for name, values in columns.items()}
        )

    buffer = []
    rows_since_prune = 0
    for candidates in iter_candidates():
        buffer.append(candidates)
        rows_since_prune += len(candidates)
        if rows_since_prune > _PAIRS_AT_ONCE:
            buffer = [select_top_k(buffer)]
            rows_since_prune = 0
    top_k = select_top_k(buffer)
    queries = pa.Table.from_batches(pending_batches)
    counts = np.diff(
        np.searchsorted(
            top_k["place"].to_numpy(), queries["place"].to_numpy(), "right"
        ),
        prepend=0,
    )
    neighbors = to_ragged_array(top_k.drop_columns("place").to_struct_array(), counts)
    return pa.table({"carried": queries["carried"], "neighbors": neighbors})


def _encode_message(kind: int, block_id: int, rows: pa.Table) -> list[dict]:
    """Serialize the rows into a single ``_MESSAGE_SCHEMA`` record; return an empty list if there are no rows."""
    return (
        [{"kind": kind, "party": block_id, "parcel": serialize_table(rows)}]
        if len(rows)
        else []
    )
