"""Imputation by chained equations with predictive mean matching, where any observed row can be a donor.

Rows are hash-partitioned into shards of bounded size, so each shard is a random sample of the table. Every step fits
its regression on the current values of all shards. Missing and observed rows are then range-partitioned by prediction,
so each missing value is drawn from its nearest donors in the whole table. A single-shard table runs the same steps in
one task. Without trees, the number of shards affects only the floating-point rounding of the regression sums.

Once loaded, the shards are never reshuffled. A step shuffles only arrays of predictions, matches and imputed values.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, isnull, monotonically_increasing_id
from pyspark.sql.types import StructType

from tabmine.functions import sql
from tabmine.kernels.arrow import (
    rebatch,
    group_indices,
    to_list_array,
    serialize_table,
    deserialize_batches,
)
from tabmine.kernels.chained import (
    FixedEffectsStep,
    Shard,
    choose_donors,
    fit_fixed_effects_step,
)
from tabmine.operators.columns import with_expressions
from tabmine.operators.joins import lookup_join
from tabmine.session import materialize_checkpoint

_WHOLE_PARTITION = sys.maxsize
_DIRECT_MERGE_SHARDS = 256
_MAX_SHARD_SPLIT = 4
_SAMPLE_ROWS_PER_RANGE = 256


def impute_by_matching(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    *,
    predictors: Sequence[str] = (),
    level: str = "0",
    sweeps: int = 10,
    donors: int = 5,
    trees: int = 0,
    seed: int = 42,
    shard_cells: int = 2**22,
) -> DataFrame:
    """Impute missing values in numeric columns with observed values from the same column.

    Observed values never change, and a column with no observed values stays null. Exact duplicate rows all count in
    the regressions, but act as a single donor and receive the same imputed values.

    Args:
        key: column that, together with ``seed``, determines all random draws.
        predictors: SQL expressions for additional features with no missing values, such as one-hot indicators.
        level: SQL expression for a zero-based category index. Each level gets its own intercept, which, unlike
            one-hot encoding, stays cheap with thousands of levels.
        donors: number of rows nearest in predicted value from which a donor is drawn at random.
        trees: number of boosted trees that correct each regression, fitted per shard on all its observed rows. They
            capture interactions and nonlinear effects, at several times the cost.
        shard_cells: approximate maximum number of values held by one task.
    """
    if sweeps < 1:
        raise ValueError("Matching needs at least one sweep.")
    value_exprs = {name: sql.finite(name) for name in columns}
    num_rows, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({expr})" for expr in value_exprs.values())
    ).first()
    observed_counts = {
        name: count for name, count in zip(value_exprs, non_null_counts) if count
    }
    targets = [
        position
        for position, count in enumerate(observed_counts.values())
        if count < num_rows
    ]
    if not targets:
        return with_expressions(df, value_exprs)

    observed_expr = sql.array(map(value_exprs.get, observed_counts))
    predictors_expr = f"CAST({sql.array(predictors)} AS array<double>)"
    hash_expr = f"xxhash64({seed}, {sql.quoted(key)}, {observed_expr}, {predictors_expr}, {level})"
    keyed = with_expressions(df, {"_given": observed_expr, "_seed": hash_expr})
    inputs = keyed.selectExpr(
        "_seed AS seed",
        "_given AS given",
        f"{predictors_expr} AS predictors",
        f"INT({level}) AS level",
    )
    num_shards = math.ceil(
        num_rows * (len(observed_counts) + len(predictors)) / shard_cells
    )
    if num_shards > 1 and not trees:
        # Every step waits for its last task, so round the shard count up to a multiple of the core count.
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_shards = min(
            math.ceil(num_shards / cores) * cores, _MAX_SHARD_SPLIT * num_shards
        )
    deduplicated = inputs.groupBy(inputs.columns).agg(F.count("*").alias("weight"))
    # Shard by seed range so that the order of tied donors does not depend on the number of shards.
    with_shard_id = deduplicated.withColumn(
        "shard",
        F.expr(
            f"INT(shiftright((shiftright(seed, 32) + {2**31}L) * {num_shards}, 32))"
        ),
    )
    shards = with_shard_id.repartitionById(num_shards, "shard").sortWithinPartitions(
        "seed", "given"
    )
    with_row_id = materialize_checkpoint(
        shards.withColumn("row", monotonically_increasing_id())
    )
    completed = _run_chained_imputation(
        with_row_id, num_shards, len(observed_counts), targets, sweeps, donors, trees
    )

    imputations = completed.selectExpr(
        "seed AS _seed", "given AS _given", "current AS _filled"
    )
    has_missing = exists("_given", isnull)
    imputed_rows = lookup_join(
        keyed.filter(has_missing), imputations.filter(has_missing), ["_seed", "_given"]
    )
    all_rows = (
        keyed.filter(~has_missing)
        .withColumn("_filled", col("_given"))
        .unionByName(imputed_rows)
    )
    value_exprs |= {
        name: f"_filled[{position}]" for position, name in enumerate(observed_counts)
    }
    return with_expressions(all_rows, value_exprs).drop(*imputations.columns)


def _run_chained_imputation(
    shards: DataFrame,
    count: int,
    num_columns: int,
    targets: list[int],
    sweeps: int,
    donors: int,
    trees: int,
) -> DataFrame:
    """Initialize missing values to the column means and run all sweeps.

    The result includes at least the rows with missing values, with their final values in ``current``.
    """
    value_exprs = [f"given[{position}]" for position in range(num_columns)]
    means, num_levels = shards.selectExpr(
        sql.array(f"avg({expr})" for expr in value_exprs), "max(level) + 1"
    ).first()
    initial_expr = sql.array(
        f"coalesce({expr}, {sql.number(mean)})"
        for expr, mean in zip(value_exprs, means)
    )
    shards = with_expressions(shards, {"current": initial_expr})
    load = partial(
        Shard, origin=np.array(means), levels=num_levels, donors=donors, trees=trees
    )
    schedule = list(enumerate(targets * sweeps))
    return (_chain_alone if count == 1 else _run_distributed_sweeps)(
        shards, load, schedule
    )


def _run_distributed_sweeps(
    shards: DataFrame, load: partial[Shard], turns: Sequence[tuple[int, int]]
) -> DataFrame:
    """Run the imputation steps across multiple shards.

    Each step aggregates the regression sums, matches donors across shards, and stores only its column's imputed
    values. Shards and imputed values are co-partitioned pair RDDs, so combining them needs no shuffle.
    """
    first_row_ids = np.sort(
        [row_id for _, row_id in shards.groupBy("shard").min("row").collect()]
    )
    num_shards = len(first_row_ids)

    def deserialize_shard(payload: bytes) -> tuple[int, Shard]:
        block = pa.Table.from_batches(deserialize_batches([pa.scalar(payload)]))
        return int(np.searchsorted(first_row_ids, block["row"][0].as_py())), load(block)

    serialized = _map_shards(
        shards,
        lambda block: [pa.record_batch({"parcel": [serialize_table(block)]})],
        "parcel binary",
    )
    base_rdd = serialized.rdd.map(
        lambda row: deserialize_shard(row.parcel)
    ).partitionBy(num_shards)
    current_rdd = base_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    imputations = {}
    try:
        for step_index, target in turns:
            sums, sample = _collect_sums_and_sample(current_rdd, target, first_row_ids)
            step = fit_fixed_effects_step(sums, target, step_index)
            imputations[target] = _matched(
                current_rdd,
                first_row_ids,
                step,
                sample.cuts(step, num_shards),
                load.keywords["donors"],
            )
            imputations[target].checkpoint()
            current_rdd = base_rdd.context.union([base_rdd, *imputations.values()])
        results = _map_imputed_shards(
            current_rdd, lambda shard, _: [(serialize_table(shard.completed()),)]
        ).toDF("parcel binary")
        completed = results.mapInArrow(
            lambda batches: deserialize_batches(
                payload for batch in batches for payload in batch["parcel"]
            ),
            "row long, current array<double>",
        )
        return materialize_checkpoint(
            shards.filter(exists("given", isnull))
            .drop("current")
            .join(completed, "row")
        )
    finally:
        base_rdd.unpersist()


def _matched(
    shards: RDD,
    firsts: np.ndarray,
    step: FixedEffectsStep,
    cuts: np.ndarray,
    closest: int,
) -> RDD:
    """Match donors for one step and return ``(target, row_ids, imputed_values)`` keyed by shard.

    The range boundaries in ``cuts`` affect load balancing, never which donor is chosen.
    """
    num_shards = len(firsts)

    def group_by_shard(row_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        return group_indices(np.searchsorted(firsts, row_ids, "right") - 1)

    def emit_entries(shard: Shard, _: list) -> Iterator[tuple[int, pa.RecordBatch]]:
        for entries in shard.entries(step, cuts):
            yield from (
                (partition_id, entries.take(indices))
                for partition_id, indices in group_indices(entries["part"].to_numpy())
            )

    def match_donors(
        pairs: Iterable[tuple[int, pa.RecordBatch]],
    ) -> Iterator[tuple[int, np.ndarray]]:
        if entries := [batch for _, batch in pairs]:
            matches = choose_donors(pa.Table.from_batches(entries), closest)
            requests = np.stack(
                [matches["row"].to_numpy(), matches["donor"].to_numpy()]
            )
            yield from (
                (shard_id, requests[:, indices])
                for shard_id, indices in group_by_shard(requests[1])
            )

    def fetch_donor_values(
        shard: Shard, requests: list[np.ndarray]
    ) -> Iterator[tuple[int, tuple]]:
        if requests:
            row_ids, donor_ids = np.concatenate(requests, axis=1)
            values = shard.donations(step, donor_ids)
            yield from (
                (shard_id, (step.target, row_ids[indices], values[indices]))
                for shard_id, indices in group_by_shard(row_ids)
            )

    requests = (
        _map_imputed_shards(shards, emit_entries)
        .partitionBy(num_shards)
        .mapPartitions(match_donors)
        .partitionBy(num_shards)
    )
    return _map_imputed_shards(
        shards.context.union([shards, requests]), fetch_donor_values
    ).partitionBy(num_shards)


def _map_imputed_shards(shards: RDD, func: Callable[[Shard, list], Iterable]) -> RDD:
    """Apply the imputed values to each shard, then call ``func`` with it and the arrays shuffled to its partition."""

    def process_partition(pairs):
        if items := [item for _, item in pairs]:
            [shard] = (
                item for item in items if not isinstance(item, tuple | np.ndarray)
            )
            for imputations in (item for item in items if isinstance(item, tuple)):
                shard.put(*imputations)
            yield from func(
                shard, [item for item in items if isinstance(item, np.ndarray)]
            )

    return shards.mapPartitions(process_partition)


def _collect_sums_and_sample(
    shards: RDD, target: int, firsts: np.ndarray
) -> tuple[np.ndarray, Shard]:
    """Aggregate a column's regression sums over all shards, and sample the first shard to estimate range boundaries."""

    def summarize(shard: Shard, _: list) -> list[tuple]:
        sample = (
            shard.sample(_SAMPLE_ROWS_PER_RANGE * len(firsts))
            if shard.first_row == firsts[0]
            else None
        )
        return [(shard.sums(target), sample)]

    def merge(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] or right[1]

    summaries = _map_imputed_shards(shards, summarize)
    return (
        summaries.reduce(merge)
        if shards.getNumPartitions() <= _DIRECT_MERGE_SHARDS
        else summaries.treeReduce(merge)
    )


def _chain_alone(
    shards: DataFrame, load: partial[Shard], turns: Sequence[tuple[int, int]]
) -> DataFrame:
    """Run the imputation steps on a single shard, where all regression sums and donors are available locally."""

    def impute_shard(block: pa.Table) -> list[pa.RecordBatch]:
        shard = load(block)
        for step_index, target in turns:
            shard.fill(fit_fixed_effects_step(shard.sums(target), target, step_index))
        return block.set_column(
            block.column_names.index("current"), "current", to_list_array(shard.current)
        ).to_batches()

    return _map_shards(shards, impute_shard, shards.schema.toNullable())


def _map_shards(
    shards: DataFrame,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    def process_partition(batches):
        for block in rebatch(batches, _WHOLE_PARTITION):
            yield from func(block)

    return shards.mapInArrow(process_partition, schema)
