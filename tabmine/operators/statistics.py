"""Descriptive statistics for columns, column pairs and groups. Nulls and non-finite numbers count as missing."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabmine.functions import sql
from tabmine.limits import LEVELS, Limit
from tabmine.operators.columns import union_runs
from tabmine.operators.moments import compute_moments
from tabmine.operators.summaries import collect_bounded, create_local_dataframe

MAX_LEVELS = LEVELS.default


class ColumnSummary(NamedTuple):
    """Summary statistics of a column's finite values. All fields but ``count`` are ``None`` if there are none."""

    count: int
    minimum: float | None
    maximum: float | None
    mean: float | None
    variance: float | None

    def deviation(self, ddof: int = 0) -> float | None:
        """Return the standard deviation with divisor ``count - ddof``, or exactly 0 if all values are equal."""
        if self.minimum == self.maximum:
            return 0.0 if self.count else None
        return math.sqrt(self.variance * self.count / (self.count - ddof))


def column_summaries(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Compute summary statistics for any number of columns in a single scan."""
    if not columns:
        return {}
    unpivoted_df = df.selectExpr(
        f"posexplode({sql.array(map(sql.finite, columns))}) AS (position, value)"
    )
    agg_exprs = (
        expr(f"{name}(value)") for name in ("count", "min", "max", "avg", "var_pop")
    )
    summaries = {
        row[0]: ColumnSummary(*row[1:])
        for row in unpivoted_df.groupBy("position").agg(*agg_exprs).collect()
    }
    return {
        name: summaries.get(index, ColumnSummary(0, None, None, None, None))
        for index, name in enumerate(columns)
    }


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its counts, min, max, mean, and population and sample standard deviations."""
    arrays_df = _append_null_row(
        df.selectExpr(f"{sql.array(map(sql.finite, columns))} AS cells", "1 AS weight"),
        len(columns),
    )
    stats_df = (
        arrays_df.selectExpr("weight", "posexplode(cells) AS (position, value)")
        .groupBy("position")
        .agg(
            expr("sum(weight) AS row_count"),
            expr("count(value) AS present"),
            expr("sum(weight) - count(value) AS missing"),
            expr("min(value) AS minimum"),
            expr("max(value) AS maximum"),
            expr("avg(value) AS mean"),
            expr("stddev_pop(value) AS std_population"),
            expr("stddev_samp(value) AS std_sample"),
        )
    )
    return stats_df.selectExpr(
        f"{sql.array(map(sql.literal, columns))}[position] AS column_name",
        *stats_df.columns[1:],
    )


def compare_stages(
    stages: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute ``column_stats`` for the same columns at each stage of a job, to show what each step changed."""
    return union_runs(
        {stage: column_stats(df, columns) for stage, df in stages.items()}, "stage"
    )


def shape(df: DataFrame) -> dict[str, int]:
    """Return the row and column counts."""
    return {"rows": df.count(), "columns": len(df.columns)}


def level_counts(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_LEVELS
) -> dict[str, dict[str, int]]:
    """Count the rows for each non-null level of each column.

    Levels are cast to strings and sorted by code point. Raises ``ValueError`` above ``limit`` levels in total.
    """
    counts_by_column = {name: {} for name in columns}
    if columns:
        counts_df = unpivot_as_strings(df, columns).groupBy("position", "level").count()
        for row in (
            collect_bounded(counts_df, limit, f"levels in {list(columns)}")
            .sort_by("level")
            .to_pylist()
        ):
            counts_by_column[columns[row["position"]]][row["level"]] = row["count"]
    return counts_by_column


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot ``columns`` into ``(*id_exprs, position, level)`` rows, casting values to strings and dropping nulls."""
    levels_expr = sql.array(f"STRING({sql.quoted(name)})" for name in columns)
    return df.selectExpr(
        *id_exprs, f"posexplode({levels_expr}) AS (position, level)"
    ).filter("level IS NOT NULL")


def distinct_labels(df: DataFrame, label: str, limit: Limit = LEVELS) -> list:
    """Return the sorted distinct non-null class or cluster labels. Raises if there are more than ``limit``."""
    labels_df = df.select(sql.column(label).alias("label")).dropna().distinct()
    return sorted(
        collect_bounded(labels_df, limit.of(df), limit.advice(f"values of {label}"))[
            "label"
        ].to_pylist()
    )


def class_shares(df: DataFrame, label: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return each label's count (``class_rows``) and proportion (``share``), overall or per ``group_by`` group."""
    keys = [sql.quoted(name) for name in group_by]
    counts_df = df.groupBy(*keys, sql.quoted(label)).agg(expr("count(*) AS class_rows"))
    total = (
        F.sum("class_rows").over(Window.partitionBy(*keys))
        if group_by
        else counts_df.agg(F.sum("class_rows")).scalar()
    )
    return counts_df.withColumn("share", col("class_rows") / total)


def group_profiles(
    df: DataFrame, group_col: str, columns: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Return each group's row count (``members``), column means (rounded half-even) and z-scores (``<column>_z``).

    Each z-score compares the rounded mean, as reported, with the whole column. It is 0 for a constant column.
    """
    means = (
        expr(f"bround(avg({sql.finite(name)}), {decimals})").alias(name)
        for name in columns
    )
    z_scores = (
        f"{z_score(sql.quoted(name), summary.mean, summary.deviation())} AS {sql.quoted(name + '_z')}"
        for name, summary in column_summaries(df, columns).items()
    )
    return (
        df.groupBy(sql.quoted(group_col))
        .agg(expr("count(*) AS members"), *means)
        .selectExpr("*", *z_scores)
    )


def z_score(value: str, mean: float | None, stddev: float | None) -> str:
    """Return SQL for ``(value - mean) / stddev``. If ``stddev`` is 0, every non-null value maps to 0."""
    if stddev == 0:
        return f"IF({value} IS NULL, NULL, 0D)"
    return f"(({value} - {sql.number(mean)}) / {sql.number(stddev)})"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return pairwise-complete Pearson correlations as ``(column_a, column_b, pair_rows, correlation)``.

    The correlation is null if either column is constant over the rows where both are present.
    """
    arrays_df = _append_null_row(
        df.selectExpr(f"{sql.array(map(sql.finite, columns))} AS cells", "1 AS weight"),
        len(columns),
    )
    index_pairs = (
        {"a": str(a), "b": str(b)}
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    pairs_df = arrays_df.selectExpr("cells", sql.rows(index_pairs)).selectExpr(
        "a", "b", "cells[a] AS x", "cells[b] AS y"
    )
    upper_triangle_df = pairs_df.groupBy("a", "b").agg(
        expr("regr_count(y, x) AS pair_rows"),
        expr(
            "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))) AS raw"
        ),
    )
    names_expr = sql.array(map(sql.literal, columns))
    return upper_triangle_df.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS first"
    ).selectExpr(
        f"{names_expr}[first] AS column_a",
        f"{names_expr}[a + b - first] AS column_b",
        "pair_rows",
        "IF(a = b OR abs(raw) > 1, signum(raw), raw) AS correlation",
    )


def covariance_matrix(
    df: DataFrame, features: str | Sequence[str], dimensions: int | None = None
) -> DataFrame:
    """Return the sample covariance matrix of the complete rows as ``(dim_a, dim_b, covariance)``.

    Covariances are null if there are fewer than two complete rows. For an array column, ``dimensions`` is the
    expected array length, and rows with any other length are excluded.
    """
    if isinstance(features, str):
        df = df.filter(f"array_size({sql.quoted(features)}) = {int(dimensions)}")
    size = dimensions or len(features)
    moments = compute_moments(df, features)
    matrix = (
        (moments.scatter / (moments.count - 1)).tolist()
        if moments and moments.count > 1
        else [[None] * size] * size
    )
    entries = [
        (a, b, value) for a, row in enumerate(matrix) for b, value in enumerate(row)
    ]
    return create_local_dataframe(
        df.sparkSession, entries, "dim_a int, dim_b int, covariance double"
    )


def _append_null_row(df: DataFrame, num_columns: int) -> DataFrame:
    """Append a zero-weight row of nulls, so that even an empty table yields a result for every column."""
    return df.union(
        create_local_dataframe(
            df.sparkSession,
            [([None] * num_columns, 0)],
            "cells array<double>, weight int",
        )
    )
