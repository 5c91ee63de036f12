"""Exact quantiles for tables of any size.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. The whole-table functions
here locate the requested ranks by iterative histogram refinement instead: each scan narrows a rank's range by a
factor of thousands and shuffles only bucket counts. Integers usually need one scan and continuous values two.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tabmine.functions import sql
from tabmine.kernels.arrow import group_indices
from tabmine.operators.ranking import with_running_total
from tabmine.operators.summaries import collect_bounded, create_local_dataframe

_ZOOM_BUCKETS = 4096
_MAX_BUCKETS = 4_000_000
# The value range is unknown before the first scan, so it uses log-scale buckets.
_FIRST_BUCKET = "BIGINT(signum(value) * floor(log1p(abs(value)) * 512))"
_ZOOM_BUCKET = f"floor((value - low) / (high - low) * {_ZOOM_BUCKETS})"


class RankedValue(NamedTuple):
    """The value at a given rank, and the rank of its first occurrence."""

    value: float
    first_rank: int


@dataclass
class OrderStatistics:
    """The size of a series and its values at the requested zero-based ranks."""

    count: int
    at: dict[int, RankedValue]

    def quantile(
        self, probability: float | Fraction, method: str = "interpolated"
    ) -> float | None:
        """Return the quantile at probability p, or ``None`` for an empty series.

        ``interpolated`` interpolates linearly at position p(n - 1); ``discrete`` returns the first value whose
        cumulative proportion is at least p.
        """
        if method not in ("interpolated", "discrete"):
            raise ValueError(f"Unknown quantile method {method!r}.")
        if not self.count:
            return None
        lower_rank, upper_rank, discrete_rank = _quantile_ranks(probability, self.count)
        if method == "discrete":
            return self.at[discrete_rank].value
        low = self.at[lower_rank].value
        high = self.at[upper_rank].value
        return low + (high - low) * float(
            exact(probability) * (self.count - 1) - lower_rank
        )


def exact(share: float | Fraction) -> Fraction:
    """Convert a decimal such as 0.1 to an exact fraction, to avoid rounding errors in comparisons with counts."""
    return Fraction(str(share))


def order_statistics(
    values_df: DataFrame,
    select_ranks: Callable[[dict[Hashable, int]], Mapping[Hashable, Iterable[int]]],
) -> dict[Hashable, OrderStatistics]:
    """Find values by rank in ``values_df(series, value)``. The number of series must be small enough for the driver.

    ``select_ranks`` receives the size of every series and returns the ranks to find in each.
    Null values are skipped; all others must be finite. An optional integer column ``weight`` holds frequency weights.
    """
    values_df = values_df.filter("value IS NOT NULL")
    if "weight" not in values_df.columns:
        values_df = values_df.selectExpr("*", "1 AS weight")
    histograms = _collect_histograms(
        values_df.selectExpr(
            "series AS span", "value", "weight", f"{_FIRST_BUCKET} AS bucket"
        )
    )
    sizes = {series: int(counts.sum()) for series, (counts, _, _) in histograms.items()}
    stats = {series: OrderStatistics(size, {}) for series, size in sizes.items()}
    searches = [
        (series, rank, series, 0)
        for series, ranks in select_ranks(sizes).items()
        for rank in set(ranks)
    ]
    span_schema = f"span int, series {values_df.schema['series'].dataType.simpleString()}, low double, high double"
    while True:
        spans = {}
        pending_searches = []
        for series, rank, span, rank_offset in searches:
            counts, lows, highs = histograms[span]
            start_ranks = rank_offset + np.cumsum(counts) - counts
            bucket = np.searchsorted(start_ranks, rank, side="right") - 1
            low = float(lows[bucket])
            high = float(highs[bucket])
            start_rank = int(start_ranks[bucket])
            if low == high:
                stats[series].at[rank] = RankedValue(low, start_rank)
            else:
                pending_searches.append(
                    (
                        series,
                        rank,
                        spans.setdefault((series, low, high), len(spans)),
                        start_rank,
                    )
                )
        if not pending_searches:
            return stats
        ranges_df = create_local_dataframe(
            values_df.sparkSession,
            [(span, *key) for key, span in spans.items()],
            span_schema,
        )
        in_range_df = values_df.join(broadcast(ranges_df), "series").filter(
            "value BETWEEN low AND high"
        )
        histograms = _collect_histograms(
            in_range_df.selectExpr(
                "span", "value", "weight", f"{_ZOOM_BUCKET} AS bucket"
            )
        )
        searches = pending_searches


def series_quantiles(
    values_df: DataFrame, probabilities: Sequence[float | Fraction]
) -> dict[Hashable, OrderStatistics]:
    """Compute the order statistics needed for the given quantiles of each series, under either method."""
    return order_statistics(
        values_df,
        lambda sizes: {
            series: [
                rank
                for probability in probabilities
                for rank in _quantile_ranks(probability, size)
            ]
            for series, size in sizes.items()
        },
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float | Fraction]
) -> dict[str, OrderStatistics]:
    """Compute the order statistics for the given quantiles of each column's finite values, in shared scans."""
    if not columns:
        return {}
    values_df = df.selectExpr(
        f"posexplode({sql.array(map(sql.finite, columns))}) AS (series, value)"
    )
    stats = series_quantiles(values_df, probabilities)
    return {
        name: stats.get(series, OrderStatistics(0, {}))
        for series, name in enumerate(columns)
    }


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values, or ``None`` for a column without any."""
    return {
        name: stats.quantile(0.5)
        for name, stats in column_quantiles(df, columns, [0.5]).items()
    }


def grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact interpolated quantiles for any number of groups of any size.

    Returns the keys, ``value_count`` and one column per entry of ``probabilities``, for each group that has
    a finite value. Duplicate values are aggregated before the shuffle, and large groups are sorted across many tasks.
    """
    keys = [sql.quoted(key) for key in by]
    counts_df = (
        df.filter(sql.is_finite(value_column))
        .groupBy(*keys, expr(f"DOUBLE({sql.quoted(value_column)}) AS _value"))
        .count()
    )
    cumulative_df = with_running_total(counts_df, "count", ["_value"], by)

    def build_quantile_expr(probability: float) -> str:
        position = f"({sql.number(probability)} * (group_total - 1))"
        low = f"min(IF(running_total > floor({position}), _value, NULL))"
        high = f"min(IF(running_total > ceil({position}), _value, NULL))"
        return f"{low} + ({high} - {low}) * min({position} - floor({position}))"

    return cumulative_df.groupBy(*keys).agg(
        F.max("group_total").alias("value_count"),
        *(
            expr(build_quantile_expr(probability)).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def _quantile_ranks(probability: float | Fraction, count: int) -> tuple[int, int, int]:
    """Return the two ranks around the interpolation point, and the rank at which the cumulative proportion reaches p."""
    exact_probability = exact(probability)
    position = exact_probability * (count - 1)
    return (
        math.floor(position),
        math.ceil(position),
        max(0, math.ceil(exact_probability * count) - 1),
    )


def _collect_histograms(
    bucketed_df: DataFrame,
) -> dict[Hashable, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Collect the count, minimum and maximum of each non-empty bucket per span, in ascending order."""
    histogram_df = bucketed_df.groupBy("span", "bucket").agg(
        expr("sum(weight) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    table = collect_bounded(
        histogram_df, _MAX_BUCKETS, "histogram buckets; there are too many series"
    ).sort_by("low")
    spans = table["span"].combine_chunks().dictionary_encode()
    bucket_stats = [table[name].to_numpy() for name in ("size", "low", "high")]
    return {
        spans.dictionary[code].as_py(): tuple(stat[rows] for stat in bucket_stats)
        for code, rows in group_indices(spans.indices.to_numpy())
    }
