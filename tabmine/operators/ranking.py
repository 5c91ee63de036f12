"""Ranks and running totals that do not require a whole group to fit in one task.

A window partitioned by class or customer sorts each group in a single task. Here the table is range-partitioned
and sorted instead, so a large group spans many partitions, each offset by the total of the preceding ones.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tabmine.functions import sql
from tabmine.operators.joins import lookup_join
from tabmine.session import materialize_checkpoint


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the row's zero-based position in its group, and ``group_size``.

    Rows that tie on ``order_by`` get distinct ranks, which stay stable across actions.
    """
    sorted_df = _range_sort_and_materialize(df, order_by, by)
    with_offsets_df = _with_block_totals(
        sorted_df, by, "count(*)", less="min(_position)"
    )
    return with_offsets_df.selectExpr(
        *map(sql.quoted, df.columns),
        "_before + _position AS rank",
        "_total AS group_size",
    )


def with_running_total(
    df: DataFrame,
    value_column: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the sum of an integer column up to and including the row, and ``group_total``."""
    sorted_df = _range_sort_and_materialize(df, order_by, by)
    with_offsets_df = _with_block_totals(
        sorted_df, by, f"sum({sql.quoted(value_column)})"
    )
    block_window = Window.partitionBy(*map(sql.quoted, by), "_block").orderBy(
        "_position"
    )
    block_running_total = F.sum(sql.quoted(value_column)).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_offsets_df.select(
        *map(sql.quoted, df.columns),
        (col("_before") + block_running_total).alias("running_total"),
        col("_total").alias("group_total"),
    )


def _range_sort_and_materialize(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str]
) -> DataFrame:
    """Range-sort and checkpoint the rows, so that each row's ``_block`` (partition ID) and ``_position`` are stable."""
    sort_keys = [
        sql.quoted(key) if isinstance(key, str) else key for key in [*by, *order_by]
    ]
    # Using the source partition as the last sort key lets a range boundary fall inside a run of identical rows.
    sorted_df = (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*sort_keys, "_source")
        .drop("_source")
    )
    return materialize_checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _position",
        )
    )


def _with_block_totals(
    sorted_df: DataFrame, by: Sequence[str], total_expr: str, less: str = "0"
) -> DataFrame:
    """Add the group's ``_total`` and the offset ``_before``: its total over preceding blocks minus the aggregate ``less``."""
    group_keys = [sql.quoted(key) for key in by]
    subtotals_df = sorted_df.groupBy(*group_keys, "_block").agg(
        expr(f"{total_expr} AS part"), expr(f"{less} AS less")
    )
    if not by:
        return _with_global_totals(sorted_df, subtotals_df)
    group_window = Window.partitionBy(*group_keys).orderBy("_block")
    preceding_total = F.sum("part").over(group_window) - col("part")
    group_total = F.sum("part").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    totals_df = subtotals_df.select(
        *group_keys,
        "_block",
        (preceding_total - col("less")).alias("_before"),
        group_total.alias("_total"),
    )
    return lookup_join(sorted_df, totals_df, [*by, "_block"])


def _with_global_totals(sorted_df: DataFrame, subtotals_df: DataFrame) -> DataFrame:
    """Add ``_before`` and ``_total`` without grouping. One offset per partition is small enough to inline as a literal."""
    rows = sorted(subtotals_df.collect())
    offsets = np.zeros(rows[-1]["_block"] + 1 if rows else 1, np.int64)
    total = 0
    for block, subtotal, adjustment in rows:
        offsets[block] = total - adjustment
        total += subtotal
    return sorted_df.selectExpr(
        "*",
        f"{sql.number_array(offsets, 'bigint')}[_block] AS _before",
        f"{total}L AS _total",
    )
