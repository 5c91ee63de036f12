"""SQL implementations of the itemset and rule queries. A recursive CTE extends itemsets one item at a time."""

from tabmine.queries.fragments_sql import TRAINING_END, format_each
from tabmine.queries.tables import DRUGS

_DRUG_ITEMS = format_each("IF({0} = 1, '{0}', NULL)", DRUGS)
_ISOLATE_BASKETS = f"""
    SELECT list_distinct([
        'age_' || ['Young', 'Middle-aged', 'Old'][
            1 + (3 * (age - low) > high - low)::INT + (3 * (age - low) > 2 * (high - low))::INT],
        'gram_id_' || gram_id, 'decade_' || decade, {_DRUG_ITEMS}]) AS items
    FROM (SELECT *, min(age) OVER () AS low, max(age) OVER () AS high FROM isolates)
"""
_TRAINING_BASKETS = f"SELECT list_distinct([{_DRUG_ITEMS}]) AS items FROM isolates WHERE reported_at < {TRAINING_END}"
_BRAND_BASKETS = """
    SELECT list(DISTINCT p_brand) AS items FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE p_brand IS NOT NULL GROUP BY l_orderkey
"""
_MAIN_MEASURES = "antecedents, consequents, s AS baskets, s / n AS support, s / a AS confidence, s / a / (c / n) AS lift"


def _rule_mining_ctes(baskets_sql: str, min_support: str) -> str:
    """Build the ``itemsets`` and ``rules`` CTEs.

    ``n`` is the total basket count; ``a``, ``c`` and ``s`` count baskets with the antecedents, consequents and both.
    """
    return f"""
    WITH RECURSIVE kinds AS (SELECT list_sort(items) AS items, count(*) AS copies FROM ({baskets_sql}) GROUP BY 1),
    held AS (
        SELECT []::VARCHAR[] AS itemset, items, copies, sum(copies) OVER () AS n FROM kinds
        UNION ALL
        (SELECT list_append(itemset, item), items, copies, n FROM (SELECT *, unnest(items) AS item FROM held)
         WHERE len(itemset) = 0 OR item > itemset[-1]
         QUALIFY sum(copies) OVER (PARTITION BY itemset, item) >= {min_support} * n::BIGINT)
    ),
    itemsets AS (SELECT itemset, sum(copies)::BIGINT AS s, n::BIGINT AS n FROM held WHERE len(itemset) > 0
          GROUP BY ALL),
    splits AS (
        SELECT s, n, list_filter(itemset, lambda item, place: mask >> (place - 1) & 1 = 1) AS antecedents,
               list_filter(itemset, lambda item, place: mask >> (place - 1) & 1 = 0) AS consequents
        FROM (SELECT *, unnest(range(1, (1 << len(itemset)) - 1)) AS mask FROM itemsets)
    ),
    rules AS (
        FROM splits JOIN (SELECT itemset AS antecedents, s AS a FROM itemsets) USING (antecedents)
                    JOIN (SELECT itemset AS consequents, s AS c FROM itemsets) USING (consequents)
    )"""


_THRESHOLD_SEARCH_CTES = f"""{_rule_mining_ctes(_ISOLATE_BASKETS, "0.05")},
    settings AS (
        SELECT (range + 1)::INT AS setting, [0.05, 0.1, 0.4][range // 9 + 1] AS min_support,
               [0.7, 0.85, 0.95][range // 3 % 3 + 1] AS min_confidence, [1.1, 1.5, 4.0][range % 3 + 1] AS min_lift
        FROM range(27)
    ),
    passing AS (FROM settings LEFT JOIN rules
          ON s >= min_support * n AND s >= min_confidence * a AND s * n > min_lift * (a * c)),
    counted AS (
        SELECT setting, min_support::DOUBLE AS min_support, min_confidence::DOUBLE AS min_confidence,
               min_lift::DOUBLE AS min_lift, count(s) AS rule_count
        FROM passing GROUP BY ALL
    ),
    chosen AS (SELECT min(setting) FROM counted WHERE rule_count BETWEEN 20 AND 50)"""

FREQUENT_ITEMSETS = f"""{_rule_mining_ctes(_ISOLATE_BASKETS, "0.05")}
    SELECT itemset, len(itemset)::INT AS item_count, s AS baskets, s / n AS support FROM itemsets
"""

RULE_COUNTS = f"{_THRESHOLD_SEARCH_CTES} SELECT *, setting IS NOT DISTINCT FROM (FROM chosen) AS is_chosen FROM counted"

SELECTED_RULES = f"""{_THRESHOLD_SEARCH_CTES}
    SELECT antecedents, consequents, a / n AS antecedent_support, c / n AS consequent_support, s / n AS support,
           s / a AS confidence, confidence / consequent_support AS lift, 1::DOUBLE AS representativity,
           support - antecedent_support * consequent_support AS leverage,
           IF(s = a, 'inf'::DOUBLE, (1 - consequent_support) / (1 - confidence)) AS conviction,
           leverage / greatest(support * (1 - antecedent_support),
                               antecedent_support * (consequent_support - support)) AS zhangs_metric,
           s / (a + c - s) AS jaccard, (confidence - consequent_support) / (1 - consequent_support) AS certainty,
           (s / a + s / c) / 2 AS kulczynski
    FROM passing WHERE setting = (FROM chosen)
"""

STRONG_RULES = f"""{_rule_mining_ctes(_ISOLATE_BASKETS, "0.1")}
    SELECT {_MAIN_MEASURES} FROM rules WHERE 10 * s >= 9 * a AND 2 * s * n > 3 * a * c
"""

BRAND_RULES = f"""{_rule_mining_ctes(_BRAND_BASKETS, "0.002")}
    SELECT {_MAIN_MEASURES} FROM rules WHERE 100 * s >= 15 * a AND s * n > a * c
"""

EVALUATED_RULES = f"""{_rule_mining_ctes(_TRAINING_BASKETS, "0.1")},
    later AS (SELECT [{_DRUG_ITEMS}] AS items FROM isolates WHERE reported_at >= {TRAINING_END})
    SELECT antecedents, consequents, s / a AS train_confidence, count(items) AS later_matches,
           count(*) FILTER (list_has_all(items, consequents)) AS later_hits,
           later_hits / nullif(later_matches, 0) AS later_confidence
    FROM rules LEFT JOIN later ON list_has_all(items, antecedents)
    WHERE 10 * s >= 9 * a AND 2 * s * n > 3 * a * c GROUP BY antecedents, consequents, s, a
"""
