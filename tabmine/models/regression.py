"""Least-squares regression over a whole DataFrame or per group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabmine.functions import sql
from tabmine.models.base import Fitted, Learner
from tabmine.operators.columns import drop_incomplete_rows, with_expressions
from tabmine.operators.moments import compute_moments


@dataclass(eq=False)
class LinearRegression(Learner):
    """Fits ordinary least squares with an intercept on the complete rows, in a single scan.

    Uses the minimum-norm solution for collinear features, so the fit is unique.
    """

    features: Sequence[str]
    target: str
    output: str = "prediction"

    def _fit(self, df: DataFrame) -> "LinearModel":
        moments = compute_moments(df, [*self.features, self.target])
        if moments is None:
            raise ValueError(
                f"No complete rows to regress {self.target} on {list(self.features)}."
            )
        slopes, intercept = moments.least_squares(
            range(len(self.features)), len(self.features)
        )
        return LinearModel(
            dict(zip(self.features, slopes.tolist())), intercept, self.output
        )


@dataclass(eq=False)
class LinearModel(Fitted):
    """``transform`` sets ``output`` to the prediction, which is null if a feature is missing."""

    slopes: dict[str, float]
    intercept: float
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        prediction = sql.weighted_sum(
            map(sql.finite, self.slopes), self.slopes.values(), self.intercept
        )
        return with_expressions(df, {self.output: prediction})


def r2_score(
    df: DataFrame, target: str, prediction: str = "prediction"
) -> float | None:
    """Return ``1 - SSE/SST`` using the target mean in ``df``. May be negative; ``None`` for a constant target."""
    actual = sql.quoted(target)
    predicted = sql.quoted(prediction)
    scored_df = drop_incomplete_rows(df, [target, prediction])
    return scored_df.selectExpr(
        f"1 - try_divide(avg(pow({actual} - {predicted}, 2)), var_pop({actual}))"
    ).first()[0]


def fit_lines_by_group(
    df: DataFrame, by: Sequence[str], feature: str, target: str, min_rows: int = 3
) -> DataFrame:
    """Fit a simple linear regression per group, returning ``row_count``, ``slope``, ``intercept`` and ``r2``.

    The coefficients and ``r2`` are null for groups with fewer than ``min_rows`` complete rows or a constant column.
    """
    x = sql.quoted(feature)
    y = sql.quoted(target)
    can_fit = f"count(*) >= {min_rows} AND min({x}) < max({x}) AND min({y}) < max({y})"
    stats = (
        expr(f"IF({can_fit}, regr_{name}({y}, {x}), NULL) AS {name}")
        for name in ("slope", "intercept", "r2")
    )
    return (
        drop_incomplete_rows(df, [feature, target])
        .groupBy(*map(sql.quoted, by))
        .agg(expr("count(*) AS row_count"), *stats)
    )
