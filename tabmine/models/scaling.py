"""Z-score and min-max scaling. Columns are replaced in place, and missing values stay null."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabmine.functions import sql
from tabmine.models.base import Fitted, Learner
from tabmine.operators.columns import with_expressions
from tabmine.operators.statistics import column_summaries, z_score


@dataclass(eq=False)
class StandardScaler(Learner):
    """Learns each column's mean and standard deviation (population with ``ddof=0``, sample with ``ddof=1``)."""

    columns: Sequence[str]
    ddof: int = 0

    def _fit(self, df: DataFrame) -> "StandardScalerModel":
        summaries = column_summaries(df, self.columns).values()
        means = [summary.mean for summary in summaries]
        stds = [summary.deviation(self.ddof) for summary in summaries]
        return StandardScalerModel(list(self.columns), means, stds)


@dataclass(eq=False)
class StandardScalerModel(Fitted):
    """Scales columns to z-scores. A column that was constant during fitting scales to 0."""

    columns: list[str]
    means: list[float | None]
    deviations: list[float | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(df, self.scores())

    def scores(self) -> dict[str, str]:
        """Return SQL for each column's z-score."""
        return {
            name: z_score(sql.finite(name), *stats) for name, *stats in self._fits()
        }

    def restore(self, df: DataFrame) -> DataFrame:
        """Convert z-scores back to the original units."""
        return with_expressions(
            df,
            {
                name: sql.weighted_sum([sql.quoted(name)], [std], mean)
                for name, mean, std in self._fits()
            },
        )

    def scale_point(self, point: Sequence[float]) -> list[float]:
        """Convert a single point, such as a user-supplied cluster centre, to z-scores."""
        return [
            (value - mean) / std if std else 0.0
            for value, (_, mean, std) in zip(point, self._fits())
        ]

    def restore_point(self, point: Sequence[float]) -> list[float]:
        """Convert a single point from z-scores back to the original units."""
        return [
            float(score * std + mean)
            for score, (_, mean, std) in zip(point, self._fits())
        ]

    def _fits(self):
        return zip(self.columns, self.means, self.deviations)


def standardize(df: DataFrame, columns: Sequence[str], ddof: int = 0) -> DataFrame:
    """Convert ``columns`` to z-scores using statistics computed from ``df``."""
    return StandardScaler(columns, ddof).fit(df).transform(df)


@dataclass(eq=False)
class MinMaxScaler(Learner):
    """Learns each column's minimum and maximum."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> "MinMaxScalerModel":
        summaries = column_summaries(df, self.columns)
        return MinMaxScalerModel(
            {
                name: (summary.minimum, summary.maximum)
                for name, summary in summaries.items()
            }
        )


@dataclass(eq=False)
class MinMaxScalerModel(Fitted):
    """Scales each learned range to [0, 1]. A column that was constant during fitting becomes null."""

    ranges: dict[str, tuple[float | None, float | None]]

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"try_divide({sql.finite(name)} - {sql.number(low)}, {sql.number(high)} - {sql.number(low)})"
            for name, (low, high) in self.ranges.items()
        }
        return with_expressions(df, scaled_exprs)
