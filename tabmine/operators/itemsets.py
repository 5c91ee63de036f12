"""Frequent itemset mining.

Tables of categorical attributes and flags have few distinct items and many duplicate baskets. These baskets
are aggregated into weighted bitmasks and mined level by level. Baskets with high item cardinality fall back
to MLlib's FP-growth, which does not support weights and has to process every duplicate separately.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, sort_array

from tabmine.functions import sql
from tabmine.operators.quantiles import exact
from tabmine.operators.summaries import (
    aggregate_blocks,
    create_local_dataframe,
    resident,
)
from tabmine.session import cached, materialize_checkpoint

MAX_PATTERN_ITEMS = 63
MAX_PATTERN_ITEMSETS = 50_000
_SCHEMA = "itemset array<string>, baskets long, all_baskets long"


def frequent_itemsets(
    baskets: DataFrame, min_support: float, pattern_items: int = MAX_PATTERN_ITEMS
) -> DataFrame:
    """Return ``(itemset, baskets, all_baskets)`` for the sorted itemsets of any size that meet ``min_support``.

    ``baskets`` must have an ``items`` array of distinct strings. Empty baskets count towards the total.
    """
    with cached(
        baskets.groupBy(sort_array("items").alias("items")).count()
    ) as basket_counts:
        # Append a null sentinel item to count all baskets; it always sorts first.
        item_counts = (
            basket_counts.selectExpr(
                "explode(array_append(items, NULL)) AS item", "count"
            )
            .groupBy("item")
            .sum("count")
        )
        top_items = dict(
            item_counts.orderBy(desc("sum(count)"), "item")
            .limit(pattern_items + 2)
            .collect()
        )
        total_baskets = top_items.pop(None, 0)
        min_count = max(1, math.ceil(exact(min_support) * total_baskets))
        frequent_items = {
            item: count
            for item, count in sorted(top_items.items())
            if count >= min_count
        }
        itemsets = (
            _mine_from_patterns(basket_counts, frequent_items, min_count)
            if len(frequent_items) <= pattern_items
            else None
        )
    if itemsets is not None:
        return create_local_dataframe(
            baskets.sparkSession,
            [(itemset, count, total_baskets) for itemset, count in itemsets],
            _SCHEMA,
        )

    # Subtract 0.5 so that FPGrowth's floating-point ceiling yields exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / total_baskets,
        numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
    )
    with cached(baskets.select("items")) as items:
        itemsets_df = fp_growth.fit(items).freqItemsets
        return materialize_checkpoint(
            itemsets_df.selectExpr(
                "sort_array(items) AS itemset",
                "freq AS baskets",
                f"{total_baskets}L AS all_baskets",
            )
        )


def _mine_from_patterns(
    basket_counts: DataFrame, frequent_items: dict[str, int], min_count: int
) -> list[tuple[list[str], int]] | None:
    """Return all frequent itemsets with their counts, or ``None`` if there are too many to keep on the driver."""
    if not frequent_items:
        return []
    item_bits = ", ".join(
        f"{sql.literal(item)}, {1 << bit}L" for bit, item in enumerate(frequent_items)
    )
    bitmask_expr = f"aggregate(items, 0L, (pattern, item) -> pattern | coalesce(try_element_at(map({item_bits}), item), 0))"
    current_level = {
        1 << bit: count for bit, count in enumerate(frequent_items.values())
    }
    itemset_counts = dict(current_level)
    with resident(
        basket_counts.groupBy(expr(f"{bitmask_expr} AS pattern")).agg(
            F.sum("count").alias("weight")
        )
    ) as patterns:
        while current_level:
            counts = _count_extensions(
                patterns, list(current_level), len(frequent_items)
            )
            current_level = {
                itemset | 1 << bit: int(extension_counts[bit])
                for itemset, extension_counts in zip(current_level, counts)
                for bit in np.flatnonzero(extension_counts >= min_count).tolist()
                if bit >= itemset.bit_length()
            }
            itemset_counts |= current_level
            if len(itemset_counts) > MAX_PATTERN_ITEMSETS:
                return None
    return [
        ([item for bit, item in enumerate(frequent_items) if itemset >> bit & 1], count)
        for itemset, count in itemset_counts.items()
    ]


def _count_extensions(
    patterns: DataFrame, itemsets: Sequence[int], num_items: int
) -> np.ndarray:
    """Return an ``[itemset, item]`` matrix counting the baskets that contain both, computed in a single scan."""

    def count_block(block):
        bitmasks = block["pattern"].to_numpy()
        weights = (bitmasks[:, None] >> np.arange(num_items) & 1) * block[
            "weight"
        ].to_numpy()[:, None]
        return np.array(
            [
                weights.compress(bitmasks & itemset == itemset, axis=0).sum(axis=0)
                for itemset in itemsets
            ]
        )

    return aggregate_blocks(patterns, count_block, np.add)
