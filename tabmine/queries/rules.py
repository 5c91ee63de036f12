"""Frequent itemset and association rule mining queries."""

from pyspark.sql import DataFrame, SparkSession

from tabmine.operators import itemsets, rules
from tabmine.operators.joins import lookup_join
from tabmine.operators.summaries import create_local_dataframe
from tabmine.plans.rules import (
    CONFIDENCES,
    LIFTS,
    TARGET_RULE_COUNT_RANGE,
    SUPPORTS,
    mine_readable_rules,
    mine_strong_rules,
    build_attribute_baskets,
)
from tabmine.queries.tables import DRUGS, TRAINING_END, load, table_path
from tabmine.session import materialize_checkpoint

ISOLATE_ITEMS = {"banded": "age", "categories": ["gram_id", "decade"], "flags": DRUGS}
_RULE_COLUMNS = [
    "antecedents",
    "consequents",
    "baskets",
    "support",
    "confidence",
    "lift",
]


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of isolate attributes and resistances with at least 5% support."""
    itemsets_df = itemsets.frequent_itemsets(
        build_attribute_baskets(load(spark, data_dir, "isolates"), **ISOLATE_ITEMS),
        0.05,
    )
    return itemsets_df.selectExpr(
        "itemset",
        "size(itemset) AS item_count",
        "baskets",
        "baskets / all_baskets AS support",
    )


def rule_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resistance rules per threshold combination and flag the first whose count is in the target range."""
    baskets = build_attribute_baskets(
        load(spark, data_dir, "isolates"), **ISOLATE_ITEMS
    )
    search = rules.search_thresholds(
        baskets,
        rules.threshold_grid(SUPPORTS, CONFIDENCES, LIFTS),
        TARGET_RULE_COUNT_RANGE,
    )
    rows = [
        (index, *thresholds, count, thresholds == search.chosen)
        for index, (thresholds, count) in enumerate(search.counts.items(), start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "setting int, min_support double, min_confidence double, min_lift double, rule_count long, is_chosen boolean",
    )


def mine_resistance_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine resistance rules with all their metrics, using thresholds tuned to the target rule count range."""
    rules_df = mine_readable_rules(
        spark, table_path(data_dir, "isolates"), **ISOLATE_ITEMS
    ).table
    return rules_df.drop(
        "baskets", "all_baskets", "antecedent_baskets", "consequent_baskets"
    )


def strong_resistance_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine resistance rules with high support, confidence and lift."""
    return mine_strong_rules(
        spark, table_path(data_dir, "isolates"), **ISOLATE_ITEMS
    ).table.select(*_RULE_COLUMNS)


def rules_on_later_isolates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine strong rules between drugs on the training period and evaluate them on later isolates."""
    baskets = rules.to_baskets(load(spark, data_dir, "isolates"), flags=DRUGS)
    train_rules = materialize_checkpoint(
        rules.association_rules(
            baskets.filter(f"reported_at < {TRAINING_END}"),
            rules.Thresholds(0.1, 0.9, 1.5),
        )
    )
    return rules.evaluate_rules(
        train_rules, baskets.filter(f"reported_at >= {TRAINING_END}")
    ).selectExpr(
        "antecedents",
        "consequents",
        "confidence AS train_confidence",
        "matches AS later_matches",
        "hits AS later_hits",
        "try_divide(hits, matches) AS later_confidence",
    )


def order_brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with lift above 1 between brands in the same order."""
    brands = (
        load(spark, data_dir, "part")
        .selectExpr("p_partkey AS l_partkey", "p_brand")
        .dropna()
    )
    line_items = lookup_join(
        load(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey"),
        brands,
        ["l_partkey"],
    )
    baskets = rules.group_into_baskets(line_items, "l_orderkey", "p_brand")
    return rules.association_rules(baskets, rules.Thresholds(0.002, 0.15, 1)).select(
        *_RULE_COLUMNS
    )
