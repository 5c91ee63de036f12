"""Duplicate detection on 64-bit keys across a very large number of small records.

Most keys are unique, so records are packed into one row per batch and shard for the shuffle. Each batch resolves its
own duplicates and sends only the first record per key to that key's shard. As in a partial aggregation, a shard
therefore receives at most one record per key and batch, even for hot keys.

Records are NumPy structured arrays whose first fields are ``key`` and ``doc_id``. "Earlier" and "first" refer to
ordering by ``doc_id``, then by the third field.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tabmine.llm.words import as_bytes, mix64, pack_binary, unpack_binary

SHARDED_SCHEMA = (
    "shard int, single binary, repeated binary, later binary, earlier binary"
)
_SHARD_RECORDS = 1_000_000


def shard_count(spark: SparkSession, expected_records: float) -> int:
    """Return the number of shards needed to use all cores and keep per-shard memory usage low."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(expected_records / _SHARD_RECORDS),
    )


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.zeros(len(fields["doc_id"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def shard_records(
    records: np.ndarray, shards: int, settled: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Pack a batch's records into ``SHARDED_SCHEMA`` rows. ``settled`` holds known duplicates of earlier records."""
    dup_idx, first_idx = _first_occurrences(records, _has_duplicate_key(records))
    is_single = np.ones(len(records), bool)
    is_single[dup_idx] = False
    settled = records[:0] if settled is None else settled
    single = records.compress(is_single)
    repeated = records.take(dup_idx[dup_idx == first_idx])
    later, earlier = (
        np.concatenate([records.take(idx[dup_idx != first_idx]), settled])
        for idx in (dup_idx, first_idx)
    )
    parts = {
        "single": _sort_by_shard(single, single["key"], shards),
        "repeated": _sort_by_shard(repeated, repeated["key"], shards),
        "later": _sort_by_shard(later, later["doc_id"], shards),
        "earlier": _sort_by_shard(earlier, later["doc_id"], shards),
    }
    used_shards = np.unique(
        np.concatenate([shard_ids for _, shard_ids in parts.values()])
    )
    return {"shard": used_shards.astype(np.int32)} | {
        name: pack_binary(
            part, np.append(np.searchsorted(shard_ids, used_shards), len(part))
        )
        for name, (part, shard_ids) in parts.items()
    }


def find_duplicate_records(
    sharded_df: DataFrame, dtype: np.dtype, shards: int
) -> DataFrame:
    """Return a row for each sharded record whose key occurs more than once, and for each ``settled`` record.

    Each row has the record's fields, ``is_first``, and ``earlier_<field>`` columns from an earlier record with the
    same key. First occurrences and ``settled`` records reference themselves in those columns.
    """

    def build_table(
        records: np.ndarray, earlier: np.ndarray, is_first: np.ndarray
    ) -> pa.Table:
        columns = {name: records[name] for name in dtype.names}
        return pa.table(
            columns
            | {f"earlier_{name}": earlier[name] for name in dtype.names[1:]}
            | {"is_first": is_first}
        )

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        single, repeated, later, earlier = (
            unpack_binary(as_bytes(column.combine_chunks()), dtype)[0]
            for column in shard.columns[1:]
        )
        records = np.concatenate([repeated.view(np.uint8), single.view(np.uint8)]).view(
            dtype
        )
        dup_idx, first_idx = _first_occurrences(
            records,
            _has_duplicate_key(records) | (np.arange(len(records)) < len(repeated)),
        )
        duplicates = build_table(
            records.take(dup_idx), records.take(first_idx), dup_idx == first_idx
        )
        return pa.concat_tables(
            [duplicates, build_table(later, earlier, np.zeros(len(later), bool))]
        )

    empty = np.zeros(0, dtype)
    schema = from_arrow_schema(build_table(empty, empty, np.zeros(0, bool)).schema)
    n_partitions = min(
        shards, int(sharded_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        sharded_df.repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_duplicates, schema)
    )


def _has_duplicate_key(records: np.ndarray) -> np.ndarray:
    return (
        pd.Series(np.ascontiguousarray(records["key"]))
        .duplicated(keep=False)
        .to_numpy()
    )


def _first_occurrences(
    records: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices selected by ``mask`` and, for each, the index of the earliest selected record with its key."""
    indices = np.flatnonzero(mask)
    order = np.lexsort(
        [records[name][indices] for name in reversed(records.dtype.names[:3])]
    )
    _, starts, counts = np.unique(
        records["key"][indices[order]], return_index=True, return_counts=True
    )
    first_idx = np.empty_like(indices)
    first_idx[order] = np.repeat(indices[order[starts]], counts)
    return indices, first_idx


def _sort_by_shard(
    records: np.ndarray, keys: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    # Use the narrowest dtype so that NumPy can use a radix sort.
    shard_ids = ((mix64(keys) >> 32) * np.uint64(shards) >> 32).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return records.take(order), shard_ids[order]
