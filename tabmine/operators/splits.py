"""Deterministic holdout splits, samples and folds with exact sizes.

Rows are ordered by the MD5 hash of ``<seed>:<key>``, so assignments depend only on the seed and the data, never
on row order or partitioning, and can be reproduced in other tools. Holdout splits avoid a global sort by finding
the hash at the split boundary and comparing each row against it.
"""

import math
from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tabmine.functions import sql
from tabmine.operators.columns import with_expressions_once
from tabmine.operators.joins import lookup_join
from tabmine.operators.quantiles import exact, order_statistics
from tabmine.operators.ranking import with_rank
from tabmine.session import materialize_checkpoint

DEFAULT_SEED = 42

# Maps per-class row counts to per-class split boundaries, given as ascending ranks.
Cuts = Callable[[dict[Hashable, int]], dict[Hashable, Sequence[int]]]


def split_holdout(
    df: DataFrame,
    key: str,
    test_fraction: float = 0.25,
    *,
    per: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag ``test_fraction`` of the rows (rounded up) as ``is_test``, within each non-null ``per`` class if given."""

    def compute_boundaries(class_counts):
        return {
            label: [math.ceil(exact(test_fraction) * count)]
            for label, count in class_counts.items()
        }

    return _split_at_ranks(
        df, key, per, seed, compute_boundaries, "is_test", [True, False]
    )


def split_stratified(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag ``test_fraction`` of the labelled rows (rounded up) as ``is_test``, stratified by largest remainder."""

    def compute_boundaries(class_counts):
        total = sum(class_counts.values())
        quotas = {
            cls: Fraction(math.ceil(exact(test_fraction) * total) * n, total)
            for cls, n in class_counts.items()
        }
        unallocated = int(sum(quota % 1 for quota in quotas.values()))
        rounded_up_classes = sorted(quotas, key=lambda cls: (-(quotas[cls] % 1), cls))[
            :unallocated
        ]
        return {
            cls: [math.floor(quota) + (cls in rounded_up_classes)]
            for cls, quota in quotas.items()
        }

    return _split_at_ranks(
        df, key, label, seed, compute_boundaries, "is_test", [True, False]
    )


def split_three_way(
    df: DataFrame,
    key: str,
    label: str,
    val_fraction: float = 0.1,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``subset`` column of ``test``, ``validation`` or ``train``. Fractions apply per class, rounding up."""

    def compute_boundaries(class_counts):
        test_counts = {
            cls: math.ceil(exact(test_fraction) * n) for cls, n in class_counts.items()
        }
        relative_val_fraction = exact(val_fraction) / (1 - exact(test_fraction))
        return {
            cls: [n, n + math.ceil(relative_val_fraction * (class_counts[cls] - n))]
            for cls, n in test_counts.items()
        }

    return _split_at_ranks(
        df,
        key,
        label,
        seed,
        compute_boundaries,
        "subset",
        ["test", "validation", "train"],
    )


def assign_contiguous_folds(
    df: DataFrame, key: str, label: str, folds: int = 5, seed: int | None = None
) -> DataFrame:
    """Add ``fold`` by splitting each class into near-equal ranges, ordered by numeric key or shuffled by ``seed``."""

    def compute_boundaries(class_counts):
        return {
            cls: [-(-fold * n // folds) for fold in range(1, folds)]
            for cls, n in class_counts.items()
        }

    return _split_at_ranks(
        df, key, label, seed, compute_boundaries, "fold", range(folds)
    )


def assign_shuffled_folds(
    df: DataFrame, key: str, label: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ``fold`` round-robin within each shuffled class. Unlike boundary-based splits, this sorts the table."""
    return assign_nested_folds(df, key, label, folds, seed).drop("inner_fold")


def assign_nested_folds(
    df: DataFrame, key: str, label: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` as in ``assign_shuffled_folds``, plus an ``inner_fold`` that is balanced for any held-out fold."""
    labelled_df = df.filter(f"{sql.quoted(label)} IS NOT NULL")
    ranked_df = with_rank(
        labelled_df.withColumn("_hash", expr(_shuffle_key(key, seed))),
        ["_hash"],
        [label],
    )
    return ranked_df.selectExpr(
        *map(sql.quoted, df.columns),
        f"INT(rank % {folds}) AS fold",
        f"INT(rank DIV {folds} % {folds}) AS inner_fold",
    )


def sample_stratified(
    df: DataFrame, key: str, stratum: str, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a proportional stratified sample of exactly ``sample_size`` rows, or all rows if there are fewer.

    Supports any number of strata. Quotas use the largest remainder method, with ties broken by ascending
    stratum value.
    """
    counts_df = materialize_checkpoint(
        df.groupBy(sql.quoted(stratum)).agg(expr("count(*) AS _size"))
    )
    total = counts_df.selectExpr("coalesce(sum(_size), 0)").first()[0]
    if total <= sample_size:
        return df
    numerator = f"CAST(_size AS decimal(20)) * {sample_size}"
    allocation_df = counts_df.selectExpr(
        "*",
        f"{numerator} DIV {total} AS _places",
        f"BIGINT({numerator} % {total}) AS _remainder",
    )
    unallocated = sample_size - allocation_df.selectExpr("sum(_places)").first()[0]
    quotas_df = with_rank(allocation_df, [desc("_remainder"), stratum]).selectExpr(
        sql.quoted(stratum), "_size", f"_places + INT(rank < {unallocated}) AS _quota"
    )
    eligible_df = with_expressions_once(
        lookup_join(df, quotas_df.filter("_quota > 0"), [stratum]),
        {"_hash": _shuffle_key(key, seed)},
    )

    def take_sample(candidates_df: DataFrame) -> DataFrame:
        return (
            with_rank(candidates_df, ["_hash"], [stratum])
            .filter("rank < _quota")
            .select(*map(sql.quoted, df.columns))
        )

    # Only the lowest hashes can be sampled, so prefilter to reduce the sort. Fall back to sorting all
    # eligible rows in the rare case that too few pass the filter.
    sample_df = take_sample(
        eligible_df.filter(
            f"{_hash_to_fraction('_hash')} * _size <= _quota + 8 * sqrt(_quota) + 32"
        )
    )
    return sample_df if sample_df.count() == sample_size else take_sample(eligible_df)


def _shuffle_key(key: str, seed: int) -> str:
    return f"md5(concat_ws(':', {int(seed)}, {sql.quoted(key)}))"


def _hash_to_fraction(hex_digest: str) -> str:
    """Return SQL that maps the first 52 bits of a hash to [0, 1), preserving sort order."""
    return f"(BIGINT(conv(left({hex_digest}, 13), 16, 10)) / {16**13}D)"


def _split_at_ranks(
    df: DataFrame,
    key: str,
    per: str | None,
    seed: int | None,
    boundary_fn: Cuts,
    output_col: str,
    split_ids: Sequence,
) -> DataFrame:
    """Split each class, in hash or key order, at the ranks that ``boundary_fn`` computes from the class counts."""
    sort_expr = sql.quoted(key) if seed is None else _shuffle_key(key, seed)
    approx_key_expr = (
        f"DOUBLE({sort_expr})" if seed is None else _hash_to_fraction(sort_expr)
    )
    class_expr = sql.quoted(per) if per else "0"
    keyed_df = with_expressions_once(
        df.filter(f"{class_expr} IS NOT NULL"),
        {"_class": class_expr, "_key": approx_key_expr},
    )
    class_stats = order_statistics(
        keyed_df.selectExpr("_class AS series", "_key AS value"),
        lambda counts: {
            cls: [rank for rank in ranks if rank < counts[cls]]
            for cls, ranks in boundary_fn(counts).items()
        },
    )
    split_index_terms = ["0"]
    tie_conditions = []
    for cls, ranks in boundary_fn(
        {cls: stats.count for cls, stats in class_stats.items()}
    ).items():
        in_class = f"_class = {sql.literal(cls)}"
        for boundary in (rank for rank in ranks if rank < class_stats[cls].count):
            value, first_rank = class_stats[cls].at[boundary]
            at_boundary = f"_key = {sql.number(value)}"
            if boundary > first_rank:
                tie_conditions.append(f"{in_class} AND {at_boundary}")
                at_boundary += f" AND rank >= {boundary - first_rank}"
            split_index_terms.append(
                f"INT({in_class} AND (_key > {sql.number(value)} OR {at_boundary}))"
            )
    if tie_conditions:
        # A boundary falls among rows with the same key, so rank only those rows to break the tie.
        tied_df = with_rank(
            keyed_df.filter(sql.any_of(tie_conditions)),
            [expr(sort_expr)],
            ["_class", "_key"],
        )
        keyed_df = keyed_df.filter(f"NOT ({sql.any_of(tie_conditions)})").unionByName(
            tied_df, allowMissingColumns=True
        )
    split_expr = sql.choice(split_ids, " + ".join(split_index_terms))
    return keyed_df.selectExpr(
        *map(sql.quoted, df.columns), f"{split_expr} AS {output_col}"
    )
