"""Mutual information between continuous columns (Kraskov, Stoegbauer and Grassberger, 2004)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, greatest, lit, when

from tabmine.functions import sql
from tabmine.functions.numeric import digamma, hashed_normal
from tabmine.operators.neighbors import knn_join
from tabmine.operators.ranking import with_running_total
from tabmine.operators.statistics import column_summaries
from tabmine.operators.summaries import create_local_dataframe
from tabmine.session import materialize_checkpoint

_JITTER_SCALE = 1e-10


def mutual_information(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    key: str,
    k: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Estimate the mutual information of each column pair over the rows where both values are finite.

    The KSG estimator finds the 2D distance to each row's ``k``-th nearest neighbor, then counts the rows within
    that distance on each axis separately. Ties are broken with small jitter derived from the unique ``key``.
    Returns ``(column_a, column_b, pair_rows, nats)``; ``nats`` is null for a constant column or too few rows.
    """
    pair_exprs = {
        f"{axis}{pair}": f"IF({sql.all_of(map(sql.is_finite, names))}, DOUBLE({sql.quoted(name)}), NULL)"
        for pair, names in enumerate(pairs)
        for axis, name in zip("xy", names)
    }
    wide_df = df.selectExpr(
        f"{sql.quoted(key)} AS id",
        *(f"{expr} AS {name}" for name, expr in pair_exprs.items()),
    )
    summaries = column_summaries(wide_df, list(pair_exprs))

    def standardize(name: str) -> str:
        summary = summaries[name]
        is_valid = summary.count > k and summary.deviation()
        return f"({name} - {sql.number(summary.mean)}) / {sql.number(summary.deviation() if is_valid else None)}"

    point_exprs = (
        {"pair": str(pair), "x": standardize(f"x{pair}"), "y": standardize(f"y{pair}")}
        for pair in range(len(pairs))
    )
    jittered_columns = {
        axis: col(axis) + _JITTER_SCALE * hashed_normal(col("id"), lit(axis), seed=seed)
        for axis in "xy"
    }
    points = materialize_checkpoint(
        wide_df.selectExpr("id", sql.rows(point_exprs))
        .dropna()
        .withColumns(jittered_columns)
    )
    neighbors = knn_join(
        points,
        points,
        ["x", "y"],
        k,
        key="id",
        by="pair",
        apart="id",
        metric="chebyshev",
    )
    counts = _count_within_radius(
        materialize_checkpoint(
            neighbors.selectExpr(
                "pair", "id", "x", "y", f"neighbors[{k - 1}].distance AS r"
            )
        )
    )
    digamma_terms = counts.groupBy("pair").agg(
        (2 * avg(digamma(col("within")))).alias("term")
    )
    pair_metadata = [
        (pair, *names, summaries[f"x{pair}"].count) for pair, names in enumerate(pairs)
    ]
    pairs_df = create_local_dataframe(
        df.sparkSession,
        pair_metadata,
        "pair int, column_a string, column_b string, pair_rows long",
    )
    estimate = digamma(col("pair_rows")) + digamma(lit(k)) - col("term")
    nats = when(col("term").isNotNull(), greatest(estimate, lit(0.0)))
    return pairs_df.join(digamma_terms, "pair", "left").select(
        "column_a", "column_b", "pair_rows", nats.alias("nats")
    )


def _count_within_radius(radii: DataFrame) -> DataFrame:
    """For each row and axis, count the rows strictly within distance ``r``, including the row itself.

    Interval endpoints are sorted together with the values, so each count is the difference between the
    running totals at the two endpoints. This avoids a range join.
    """
    position_exprs = (
        {
            "axis": sql.literal(axis),
            "position": f"{axis} + {side} * r",
            "side": str(side),
        }
        for axis in "xy"
        for side in (1, 0, -1)
    )
    positions = radii.selectExpr("pair", "id", sql.rows(position_exprs)).selectExpr(
        "*", "INT(side = 0) AS is_value"
    )
    running_totals = with_running_total(
        positions, "is_value", ["position", desc("side")], ["pair", "axis"]
    )
    return running_totals.groupBy("pair", "axis", "id").agg(
        F.expr("greatest(sum(side * running_total), 1) AS within")
    )
