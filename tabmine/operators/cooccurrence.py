"""Co-occurrence counts for binary flags, and the Markov chain derived from them."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tabmine.functions import sql
from tabmine.functions.numeric import safe_divide

_SMALL_FLAG_COUNT = 4


def cooccurrence_totals(
    df: DataFrame, flags: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate batch or streaming input into one wide row of pair counts per group. A flag is set only if it is 1."""
    group_keys = [sql.quoted(name) for name in by]
    flags_df = df.selectExpr(
        *group_keys,
        *(f"{sql.is_set(flag)} AS set{index}" for index, flag in enumerate(flags)),
    )
    # Many flags produce many pairs, so pre-aggregate identical rows. Streams skip this as they can aggregate only once.
    if len(flags) > _SMALL_FLAG_COUNT and not df.isStreaming:
        patterns_df = flags_df.groupBy(*map(sql.quoted, flags_df.columns)).count()
    else:
        patterns_df = flags_df.withColumn("count", lit(1))
    count_exprs = (
        F.expr(f"coalesce(sum(IF(set{a} AND set{b}, count, 0)), 0)").alias(
            _pair_count_column(a, b)
        )
        for a, b in combinations_with_replacement(range(len(flags)), 2)
    )
    return patterns_df.groupBy(*group_keys).agg(*count_exprs)


def cooccurrence_counts(
    totals_df: DataFrame, flags: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the totals into one row per ordered pair of distinct flags.

    ``together`` counts rows with both flags set; ``from_rows`` and ``to_rows`` count rows with each flag set.
    ``from_total`` sums ``together`` over pairs with the same source flag, and ``total`` sums it over all pairs.
    """
    indices = range(len(flags))
    from_totals = {
        f"from{a}": " + ".join(_pair_count_column(a, b) for b in indices if b != a)
        for a in indices
    }
    pairs = (
        {
            "from_state": sql.literal(flags[a]),
            "to_state": sql.literal(flags[b]),
            "together": _pair_count_column(a, b),
            "from_rows": _pair_count_column(a, a),
            "to_rows": _pair_count_column(b, b),
            "from_total": f"from{a}",
        }
        for a, b in permutations(indices, 2)
    )
    marginals_df = totals_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in from_totals.items())
    )
    return marginals_df.selectExpr(
        *map(sql.quoted, by), sql.rows(pairs), f"{' + '.join(from_totals)} AS total"
    )


def cooccurrence_chain(
    totals_df: DataFrame, flags: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build a Markov chain over the flags with transition probabilities proportional to co-occurrence counts.

    The counts are symmetric, so ``stationary_share`` equals ``from_state``'s share of all counts. A flag
    that never co-occurs with another has transition probabilities of 0.
    """
    return cooccurrence_counts(totals_df, flags, by).select(
        *map(sql.quoted, by),
        "from_state",
        "to_state",
        "together",
        safe_divide(col("together"), col("from_total")).alias("probability"),
        try_divide("from_total", "total").alias("stationary_share"),
    )


def _pair_count_column(a: int, b: int) -> str:
    return f"both_{min(a, b)}_{max(a, b)}"
