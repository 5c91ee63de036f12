"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, count, desc, expr, grouping_id, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tabmine.functions import sql
from tabmine.operators.summaries import collect_bounded
from tabmine.session import materialize_checkpoint

BROADCAST_BYTES_SETTING = "spark.tabmine.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_MAX_TILED_KEYS = 500_000
_TILE_TASKS_PER_CORE = 64
_HOT_KEY_SAMPLE_FRACTION = 0.01


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum table size, in bytes, that the library will broadcast in this session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to ``df`` on ``keys`` using null-safe equality.

    The lookup is materialized once and broadcast if it fits the broadcast threshold, which avoids shuffling
    ``df``. Larger lookups use ``salted_join``. Without join keys, the lookup must have exactly one row, whose
    values are added as literal columns.
    """
    if not keys:
        [lookup_row] = lookup.take(2)
        return df.withColumns(
            {
                field.name: lit(value).cast(field.dataType)
                for field, value in zip(lookup.schema, lookup_row)
            }
        )
    lookup = materialize_checkpoint(lookup)
    if _size_in_bytes(lookup) <= get_broadcast_threshold(df):
        return _join_null_safe(df, broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe inner or left shuffle join, salting each hot key in proportion to its frequency.

    The lookup is read once. If its keys are unique, salting adds fewer rows to it than there are shuffle partitions.
    Key frequencies are estimated from a sample, which affects partition balance but never the result. If ``df`` is
    expensive to compute, pass a cheaper DataFrame with the same keys as ``row_keys``.
    """
    hot_keys = broadcast(_find_hot_keys(df if row_keys is None else row_keys, keys))
    hashable_columns = ", ".join(
        sql.quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    salted_df = _join_null_safe(df, hot_keys, keys, "left").withColumn(
        "_salt",
        expr(
            f"IF(_salts IS NULL, 0, INT(pmod(xxhash64(spark_partition_id(), {hashable_columns}), _salts)))"
        ),
    )
    salted_lookup = _join_null_safe(lookup, hot_keys, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    joined = _join_null_safe(
        salted_df.drop("_salts"), salted_lookup.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def group_into_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    size: str = "1",
) -> GroupedData:
    """Group both inputs into tiles of bounded size that cover every left-right row pair with matching keys.

    For each key, both sides are hashed on their unique ``id`` into shards of about ``tile_rows`` rows, and a tile
    holds one shard from each side. Adds ``is_left``, the tile's ``right_shard``, and the key's number of
    ``right_shards``. Row pairs are never materialized, and keys without left rows are dropped. The distinct keys
    (e.g. spatial cells) must fit on the driver. Both inputs are read twice, so pass materialized DataFrames. For
    pre-aggregated input, ``size`` is a SQL expression for the number of rows that each row represents.
    """
    spark = left.sparkSession
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False)), allowMissingColumns=True
    )
    shard_counts_df = combined.groupBy(*keys).agg(
        expr(f"ceil(sum(IF(is_left, {size}, 0)) / {tile_rows}) AS left_shards"),
        expr(
            f"greatest(1, ceil(sum(IF(is_left, 0, {size})) / {tile_rows})) AS right_shards"
        ),
    )
    shard_counts = collect_bounded(
        shard_counts_df.filter("left_shards > 0"), _MAX_TILED_KEYS, "keys to tile"
    )
    tile_counts = (
        shard_counts["left_shards"].to_numpy() * shard_counts["right_shards"].to_numpy()
    )
    tile_offsets = shard_counts.append_column(
        "first_tile", pa.array(tile_counts.cumsum() - tile_counts)
    )
    replicated = combined.join(
        broadcast(spark.createDataFrame(tile_offsets)), list(keys)
    ).selectExpr(
        "*",
        "pmod(xxhash64(id), IF(is_left, left_shards, right_shards)) AS own_shard",
        "explode(sequence(0, IF(is_left, right_shards, left_shards) - 1)) AS other_shard",
    )
    tiled = replicated.selectExpr(
        "*", "IF(is_left, other_shard, own_shard) AS right_shard"
    ).selectExpr(
        *combined.columns,
        "right_shard",
        "right_shards",
        "INT(first_tile + IF(is_left, own_shard, other_shard) * right_shards + right_shard) AS tile",
    )
    # Assign tiles to partitions round-robin; hash partitioning a few large groups would cause skew.
    num_partitions = min(
        max(int(tile_counts.sum()), 1),
        _TILE_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return tiled.repartitionById(num_partitions, "tile").groupBy("tile")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed one shuffle partition's share of the sampled rows, with their salt counts.

    By construction, there are fewer hot keys than shuffle partitions.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quoted_keys = list(map(sql.quoted, keys))
    grouped_sample = df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupingSets(
        [quoted_keys, []], *quoted_keys
    )
    counts = grouped_sample.agg(
        count("*").alias("_sampled"), (grouping_id() == 0).alias("_is_key")
    )
    top_counts = counts.orderBy(desc("_sampled")).limit(num_partitions).toArrow()
    sample_size = max(top_counts["_sampled"].to_pylist(), default=1)
    salt_count_expr = (
        f"INT(ceil(_sampled * {num_partitions} / {sample_size}L)) AS _salts"
    )
    return (
        spark.createDataFrame(top_counts, counts.schema)
        .filter("_is_key")
        .selectExpr(*quoted_keys, salt_count_expr)
        .filter("_salts > 1")
    )


def _join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    condition = sql.all_of(
        f"{sql.quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def _size_in_bytes(df: DataFrame) -> int:
    def build_size_expr(field: StructField) -> str:
        name = sql.quoted(field.name)
        dtype = field.dataType
        if isinstance(dtype, StringType | BinaryType):
            return f"coalesce(octet_length({name}), 0)"
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
            return f"8L * coalesce(array_size({name}), 0)"
        if isinstance(dtype, ArrayType | MapType | StructType):
            return f"coalesce(octet_length(to_json({name})), 0)"
        return "0"

    row_size_expr = " + ".join(
        [f"{8 * len(df.columns)}L", *map(build_size_expr, df.schema)]
    )
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
