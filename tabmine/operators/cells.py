"""Spatial partitioning of point tables into cells, so that joins compare only nearby rows.

Cell boundaries are chosen from a bounded sample. Bounding boxes are then computed from all rows, so the sample
affects load balancing but never the results.

Point tables have the columns ``space`` (identifies one of a few independent search spaces), ``id``, ``tag``,
``value`` and ``point``. Rows are stored and shuffled in serialized chunks, each holding rows from a single cell.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tabmine.functions import sql
from tabmine.kernels.arrow import (
    rebatch,
    group_indices,
    to_matrix,
    serialize_table,
    with_memory_cleanup,
    deserialize_batches,
)
from tabmine.kernels.spatial import (
    NO_TAG,
    BoxTree,
    assign_leaves,
    median_splits,
    prune_duplicate_points,
)
from tabmine.operators.joins import get_broadcast_threshold, group_into_tiles
from tabmine.operators.summaries import collect_bounded
from tabmine.session import materialize_checkpoint

_SAMPLE_ROWS_PER_CELL = 32
_MIN_SAMPLE_VALUES = 100_000
_MAX_CELLS = 500_000
_MIN_CELL_ROWS = 64
_MAX_CELL_ROWS = 250_000
_MAX_TILE_ROWS = 1_000_000
_MAX_CHUNK_ROWS = 8_192
_MIN_CHUNKS_PER_TILE = 8
_NO_SPLITS = (), ()

CHUNK_SCHEMA = pa.schema(
    {"space": pa.int32(), "cell": pa.int32(), "size": pa.int64(), "parcel": pa.binary()}
)
_CORNER_TYPE = pa.list_(pa.float64())
_BBOX_CHUNK_SCHEMA = pa.schema(
    [*CHUNK_SCHEMA, ("low", _CORNER_TYPE), ("high", _CORNER_TYPE), ("tag", pa.int64())]
)

# Column arrays for a batch of rows: (points, ids, tags, values).
PointRows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def to_point_table(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    value: str | None = None,
    space: str | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Project the given columns to the point table schema."""
    return df.selectExpr(
        f"{int_column_or_default(space, 0, 'INT')} AS space",
        f"{int_column_or_default(key, 0)} AS id",
        f"{int_column_or_default(tag, NO_TAG)} AS tag",
        f"{int_column_or_default(value, 0)} AS value",
        f"{sql.feature_array(features)} AS point",
    )


def int_column_or_default(
    name: str | None, default: int, sql_type: str = "BIGINT"
) -> str:
    """Return SQL that casts a column, or ``default`` if no column is given, to an integer type."""
    return f"{sql_type}({sql.quoted(name) if name else default})"


def as_arrays(table: pa.Table) -> PointRows:
    """Convert a batch of point table rows to NumPy arrays."""
    return (
        to_matrix(table["point"]),
        table["id"].to_numpy(),
        table["tag"].to_numpy(),
        table["value"].to_numpy(),
    )


def rows_by_space(table: pa.Table) -> dict[int, pa.Table]:
    """Group the rows with finite coordinates by search space."""
    table = _filter_finite_points(table)
    return {
        space: table.take(indices)
        for space, indices in group_indices(table["space"].to_numpy())
    }


@dataclass(frozen=True)
class Cells:
    """A point table partitioned by ``cell`` and stored in chunks. Each broadcast is a dict keyed by search space.

    Attributes:
        samples: the sampled rows.
        splits: the axes and thresholds of the cell boundaries.
        boxes: the bounding box corners and shared tag of each cell.
    """

    parcels: DataFrame
    tile_rows: int
    parcel_rows: int
    samples: Broadcast
    splits: Broadcast
    boxes: Broadcast

    @staticmethod
    def cut(
        points: DataFrame, row_count: int, dimensions: int, k: int | None = None
    ) -> "Cells":
        """Partition a point table into spatial cells.

        If ``k`` is given, drop non-finite points and duplicates that cannot be among any query's ``k`` nearest
        neighbours.
        """
        sc = points.sparkSession.sparkContext
        max_sample_rows = max(
            get_broadcast_threshold(points) // 8, _MIN_SAMPLE_VALUES
        ) // (dimensions + 3)
        cell_rows = max(
            min(row_count // (2 * sc.defaultParallelism), _MAX_CELL_ROWS),
            row_count * _SAMPLE_ROWS_PER_CELL // max_sample_rows,
            _MIN_CELL_ROWS,
        )
        sample_df = points.sample(_SAMPLE_ROWS_PER_CELL / cell_rows, seed=0)
        samples = rows_by_space(
            collect_bounded(sample_df, 2 * max_sample_rows, "sampled rows")
        )
        splits = sc.broadcast(
            {
                space: _compute_cell_splits(to_matrix(rows["point"]))
                for space, rows in samples.items()
            }
        )
        tile_rows = min(2 * cell_rows, _MAX_TILE_ROWS)
        chunk_rows = min(tile_rows // _MIN_CHUNKS_PER_TILE, _MAX_CHUNK_ROWS)
        chunks = materialize_chunks(_partition_by_cell(points, splits, chunk_rows, k))
        boxes = _compute_bounding_boxes(chunks, splits.value, dimensions)
        return Cells(
            chunks,
            tile_rows,
            chunk_rows,
            sc.broadcast(samples),
            splits,
            sc.broadcast(boxes),
        )

    def by_home(self, points: DataFrame) -> DataFrame:
        """Partition another point table using the same cell boundaries and materialize its chunks."""
        return materialize_chunks(
            _partition_by_cell(points, self.splits, self.parcel_rows)
        )

    def meet(self, query_chunks: DataFrame) -> GroupedData:
        """Cogroup materialized query chunks with each ``cell``'s chunks into tiles; skewed cells span several tiles."""
        sides = (
            side.select("id", *CHUNK_SCHEMA.names)
            for side in (query_chunks, self.parcels)
        )
        return group_into_tiles(*sides, ["space", "cell"], self.tile_rows, "size")


def materialize_chunks(chunks: DataFrame) -> DataFrame:
    """Assign each chunk an ``id`` and checkpoint the result so it is computed only once."""
    return materialize_checkpoint(
        chunks.withColumn("id", monotonically_increasing_id())
    )


def build_cell_chunks(
    table: pa.Table, space: int, indices: np.ndarray, cell: int, chunk_rows: int
) -> Iterator[dict]:
    """Serialize the rows at ``indices`` into ``CHUNK_SCHEMA`` records assigned to ``cell``."""
    for start in range(0, len(indices), chunk_rows):
        chunk = table.take(indices[start : start + chunk_rows])
        yield {
            "space": space,
            "cell": cell,
            "size": len(chunk),
            "parcel": serialize_table(chunk),
        }


def split_queries_and_points(
    tile: Iterable[pa.RecordBatch], block_rows: int
) -> tuple[Iterator[pa.Table], pa.Table | None]:
    """Split a ``Cells.meet`` tile into query blocks and indexed points.

    Queries are batched into the same blocks in every tile they appear in.
    """
    chunks = pa.Table.from_batches(tile)
    is_left = chunks["is_left"].to_numpy()
    order = np.argsort(chunks["id"].to_numpy())
    queries, points = (
        deserialize_batches(chunks["parcel"][i] for i in order[mask[order]].tolist())
        for mask in (is_left, ~is_left)
    )
    return rebatch(queries, block_rows), (
        None if is_left.all() else pa.Table.from_batches(points).combine_chunks()
    )


def cells_within_radius(
    boxes: BoxTree, queries: pa.Table, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell with the indices of the queries whose search radius intersects it.

    Results are generated lazily because denser tables have more cells within range.
    """
    for cell, indices, _ in boxes.reached(
        to_matrix(queries["point"]), queries["tag"].to_numpy(), radii + boxes.margin
    ):
        yield cell, indices


def _compute_cell_splits(sampled_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, axes, thresholds = median_splits(
        np.unique(sampled_points, axis=0), _SAMPLE_ROWS_PER_CELL
    )
    return axes, thresholds


def _filter_finite_points(table: pa.Table) -> pa.Table:
    return table.filter(np.isfinite(to_matrix(table["point"])).all(axis=1))


def _partition_by_cell(
    points: DataFrame, splits: Broadcast, chunk_rows: int, k: int | None = None
) -> DataFrame:
    """Group rows into per-cell chunks, each with a bounding box and the tag shared by that box's rows, if any."""

    def build_space_chunks(space: int, table: pa.Table) -> Iterator[dict]:
        if k is not None:
            table = _filter_finite_points(table)
            coords, ids, tags, _ = as_arrays(table)
            table = table.take(prune_duplicate_points(coords, ids, tags, k))
        coords = to_matrix(table["point"])
        tags = table["tag"].to_numpy()
        cells = assign_leaves(coords, *splits.value.get(space, _NO_SPLITS))
        for cell, indices in group_indices(cells):
            coords_by_axis = np.ascontiguousarray(coords[indices].T)
            shared_tag = (
                tags[indices[0]]
                if (tags[indices] == tags[indices[0]]).all()
                else NO_TAG
            )
            bbox = {
                "low": coords_by_axis.min(axis=1),
                "high": coords_by_axis.max(axis=1),
                "tag": shared_tag,
            }
            yield from (
                chunk | bbox
                for chunk in build_cell_chunks(table, space, indices, cell, chunk_rows)
            )

    def partition_batches(batches):
        for block in rebatch(batches):
            for space, indices in group_indices(block["space"].to_numpy()):
                yield pa.RecordBatch.from_pylist(
                    list(build_space_chunks(space, block.take(indices))),
                    _BBOX_CHUNK_SCHEMA,
                )

    return points.mapInArrow(
        lambda batches: with_memory_cleanup(partition_batches(batches)),
        from_arrow_schema(_BBOX_CHUNK_SCHEMA),
    )


def _compute_bounding_boxes(
    chunks: DataFrame, splits: dict, dimensions: int
) -> dict[int, tuple[np.ndarray, ...]]:
    """Return the ``BoxTree`` arguments (lower bounds, upper bounds and tags) for each search space."""
    bounds_df = chunks.groupBy("space", "cell").agg(
        expr(sql.array(f"min(low[{axis}])" for axis in range(dimensions))).alias("low"),
        expr(sql.array(f"max(high[{axis}])" for axis in range(dimensions))).alias(
            "high"
        ),
        expr(f"IF(min(tag) = max(tag), min(tag), {NO_TAG})").alias("tag"),
    )
    bounds = collect_bounded(bounds_df, _MAX_CELLS, "cells")
    boxes = {}
    for space, indices in group_indices(bounds["space"].to_numpy()):
        space_bounds = bounds.take(indices)
        axes, _ = splits.get(space, _NO_SPLITS)
        lows = np.full((len(axes) + 1, dimensions), np.inf)
        highs = -lows
        tags = np.full(len(lows), NO_TAG)
        nonempty_cells = space_bounds["cell"].to_numpy()
        lows[nonempty_cells] = to_matrix(space_bounds["low"])
        highs[nonempty_cells] = to_matrix(space_bounds["high"])
        tags[nonempty_cells] = space_bounds["tag"].to_numpy()
        boxes[space] = lows, highs, tags
    return boxes
