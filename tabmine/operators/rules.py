"""Baskets and association rules.

Baskets are rows with an ``items`` array. Thresholds are compared using integer counts, so rounding never
includes or excludes a rule that lies exactly on a threshold.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from tabmine.functions import sql
from tabmine.limits import RULE_ITEMS
from tabmine.operators.itemsets import frequent_itemsets
from tabmine.operators.joins import lookup_join
from tabmine.operators.quantiles import exact
from tabmine.session import materialize_checkpoint


class Thresholds(NamedTuple):
    """Lower bounds for a rule: inclusive for support and confidence, exclusive for lift."""

    support: float
    confidence: float
    lift: float

    def condition(self) -> str:
        """Return the thresholds as a SQL predicate over the counts from ``candidate_rules``."""
        support, confidence, lift = map(exact, self)
        joint_count = "CAST(baskets AS decimal(38))"
        antecedent_count = "CAST(antecedent_baskets AS decimal(38))"
        return sql.all_of(
            [
                f"{joint_count} * {support.denominator} >= CAST(all_baskets AS decimal(38)) * {support.numerator}",
                f"{joint_count} * {confidence.denominator} >= {antecedent_count} * {confidence.numerator}",
                f"{joint_count} * all_baskets * {lift.denominator} > {antecedent_count} * consequent_baskets * {lift.numerator}",
            ]
        )


def threshold_grid(
    supports: Sequence[float], confidences: Sequence[float], lifts: Sequence[float]
) -> list[Thresholds]:
    """Return all threshold combinations; support varies slowest and lift fastest."""
    return [
        Thresholds(*combination)
        for combination in product(supports, confidences, lifts)
    ]


def to_baskets(
    df: DataFrame, categories: Sequence[str] = (), flags: Sequence[str] = ()
) -> DataFrame:
    """Add ``items``: ``<column>_<level>`` for each non-null category, and the name of each flag that is 1."""
    item_exprs = [
        f"concat({sql.literal(name + '_')}, STRING({sql.quoted(name)}))"
        for name in categories
    ]
    item_exprs += [
        f"IF({sql.is_set(name)}, {sql.literal(name)}, NULL)" for name in flags
    ]
    return df.withColumn("items", expr(f"array_compact({sql.array(item_exprs)})"))


def group_into_baskets(
    df: DataFrame, basket_column: str, item_column: str
) -> DataFrame:
    """Aggregate purchase rows into one basket per key.

    Items are deduplicated before the shuffle, so a basket's size is bounded by the number of distinct items,
    regardless of its row count.
    """
    purchases = df.filter(f"{sql.quoted(item_column)} IS NOT NULL")
    return purchases.groupBy(sql.quoted(basket_column)).agg(
        collect_set(sql.quoted(item_column)).alias("items")
    )


def candidate_rules(itemsets: DataFrame) -> DataFrame:
    """Generate every split of each itemset into ``antecedents`` and ``consequents``, with the counts of both sides.

    Either side may contain several items, unlike MLlib's rules, which have single-item consequents.
    """
    max_items = RULE_ITEMS.of(itemsets)
    error_message = sql.literal(
        RULE_ITEMS.advice(f"An itemset has over {max_items} items")
        + ", or raise the minimum support."
    )
    max_bitmask = f"IF(size(itemset) > {max_items}, raise_error({error_message}), shiftleft(1L, size(itemset)) - 2)"
    splits = itemsets.filter("size(itemset) > 1").selectExpr(
        "*", f"explode(sequence(1, {max_bitmask})) AS split"
    )
    rules = splits.selectExpr(
        "filter(itemset, (item, place) -> getbit(split, place) = 1) AS antecedents",
        "filter(itemset, (item, place) -> getbit(split, place) = 0) AS consequents",
        "baskets",
        "all_baskets",
    )
    for side in ("antecedent", "consequent"):
        rules = lookup_join(
            rules,
            itemsets.selectExpr(f"itemset AS {side}s", f"baskets AS {side}_baskets"),
            [f"{side}s"],
        )
    return rules


def association_rules(baskets: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Mine the rules that satisfy the thresholds, with their interestingness measures."""
    return with_measures(
        candidate_rules(frequent_itemsets(baskets, thresholds.support)).filter(
            thresholds.condition()
        )
    )


def with_measures(rules: DataFrame) -> DataFrame:
    """Add the twelve standard interestingness measures to the output of ``candidate_rules``.

    Conviction is infinite for a rule with confidence 1; Zhang's metric and certainty are 0 where undefined.
    Representativity is 1, because missing items are treated as absent.
    """
    base_measures = rules.selectExpr(
        "*",
        "antecedent_baskets / all_baskets AS antecedent_support",
        "consequent_baskets / all_baskets AS consequent_support",
        "baskets / all_baskets AS support",
        "baskets / antecedent_baskets AS confidence",
    )
    leverage = "(support - antecedent_support * consequent_support)"
    zhang_denominator = "greatest(support * (1 - antecedent_support), antecedent_support * (consequent_support - support))"
    return base_measures.selectExpr(
        "*",
        "confidence / consequent_support AS lift",
        "1D AS representativity",
        f"{leverage} AS leverage",
        "coalesce(try_divide(1 - consequent_support, 1 - confidence), DOUBLE('inf')) AS conviction",
        f"coalesce(try_divide({leverage}, {zhang_denominator}), 0) AS zhangs_metric",
        "baskets / (antecedent_baskets + consequent_baskets - baskets) AS jaccard",
        "coalesce(try_divide(confidence - consequent_support, 1 - consequent_support), 0) AS certainty",
        "(confidence + baskets / consequent_baskets) / 2 AS kulczynski",
    )


class ThresholdSearch(NamedTuple):
    """Grid search result: the rule count per setting, and the first setting in the target range with its rules."""

    counts: dict[Thresholds, int]
    chosen: Thresholds | None
    rules: DataFrame


def search_thresholds(
    baskets: DataFrame, grid: Sequence[Thresholds], target_range: tuple[int, int]
) -> ThresholdSearch:
    """Find the first setting whose rule count is in the inclusive ``target_range``; return no rules if none is.

    The baskets are mined once, at the lowest support. Each setting is then applied as a filter.
    """
    candidates = candidate_rules(
        frequent_itemsets(baskets, min(setting.support for setting in grid))
    )
    counts = dict(
        zip(
            grid,
            candidates.selectExpr(
                *(f"count_if({setting.condition()})" for setting in grid)
            ).first(),
        )
    )
    chosen = next(
        (
            setting
            for setting, count in counts.items()
            if target_range[0] <= count <= target_range[1]
        ),
        None,
    )
    return ThresholdSearch(
        counts,
        chosen,
        with_measures(candidates.filter(chosen.condition() if chosen else "FALSE")),
    )


def evaluate_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add the number of holdout baskets that contain each rule's antecedents (``matches``) and both sides (``hits``).

    Identical baskets are aggregated first, and each itemset is joined only to baskets that contain its first item.
    """
    rules = rules.withColumn(
        "_whole", expr("sort_array(concat(antecedents, consequents))")
    )
    itemsets = rules.selectExpr(
        "explode(array(antecedents, _whole)) AS itemset"
    ).distinct()
    exploded_baskets = (
        baskets.groupBy("items").count().selectExpr("*", "explode(items) AS anchor")
    )
    candidate_pairs = lookup_join(
        exploded_baskets,
        itemsets.selectExpr("itemset", "itemset[0] AS anchor"),
        ["anchor"],
    )
    itemset_counts = materialize_checkpoint(
        candidate_pairs.filter("size(array_except(itemset, items)) = 0")
        .groupBy("itemset")
        .sum("count")
    )
    rules = lookup_join(
        rules, itemset_counts.toDF("antecedents", "matches"), ["antecedents"], "left"
    )
    rules = lookup_join(
        rules, itemset_counts.toDF("_whole", "hits"), ["_whole"], "left"
    )
    return rules.drop("_whole").fillna(0, ["matches", "hits"])
