"""Equal-frequency and equal-width binning with right-closed bins. MLlib's bins are left-closed and approximate."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from tabmine.functions import sql
from tabmine.models.base import Fitted, Learner
from tabmine.operators.columns import with_expressions
from tabmine.operators.quantiles import column_quantiles
from tabmine.operators.statistics import column_summaries


@dataclass(eq=False)
class EqualFrequencyBins(Learner):
    """Places bin edges at exact, interpolated quantiles. Duplicate edges raise unless ``allow_empty`` is set."""

    column: str
    bins: int = 3
    allow_empty: bool = False

    def _fit(self, df: DataFrame) -> "BinsModel":
        probabilities = [Fraction(i, self.bins) for i in range(self.bins + 1)]
        quantiles = column_quantiles(df, [self.column], probabilities)[self.column]
        edges = [quantiles.quantile(probability) for probability in probabilities]
        if quantiles.count and len(set(edges)) < len(edges) and not self.allow_empty:
            raise ValueError(
                f"The bin edges of {self.column} coincide: {edges}. Use fewer bins."
            )
        return BinsModel(self.column, edges)


@dataclass(eq=False)
class EqualWidthBins(Learner):
    """Spaces bin edges evenly between the minimum and maximum finite values."""

    column: str
    bins: int = 3

    def _fit(self, df: DataFrame) -> "BinsModel":
        summary = column_summaries(df, [self.column])[self.column]
        if not summary.count:
            return BinsModel(self.column, [None] * (self.bins + 1))
        low = Fraction(summary.minimum)
        high = Fraction(summary.maximum)
        return BinsModel(
            self.column,
            [float(low + (high - low) * i / self.bins) for i in range(self.bins + 1)],
        )


@dataclass(eq=False)
class BinsModel(Fitted):
    """``transform`` adds ``bin``, ``bin_low`` and ``bin_high``, which are all null for a missing value.

    The bin index is the number of interior edges strictly below the value.
    """

    column: str
    edges: list[float | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(
            df,
            {"bin": self._bin(), "bin_low": self._edge(0), "bin_high": self._edge(1)},
        )

    def smooth(self, df: DataFrame, output_col: str | None = None) -> DataFrame:
        """Replace each value with its bin midpoint, or write the midpoint to ``output_col`` if given."""
        return with_expressions(
            df, {output_col or self.column: f"({self._edge(0)} + {self._edge(1)}) / 2"}
        )

    def label(
        self, df: DataFrame, labels: Sequence[str], output_col: str | None = None
    ) -> DataFrame:
        """Replace each value with its bin label, or write the label to ``output_col`` if given."""
        if len(labels) != len(self.edges) - 1:
            raise ValueError(f"Need {len(self.edges) - 1} labels, not {len(labels)}.")
        return with_expressions(
            df, {output_col or self.column: sql.choice(labels, self._bin())}
        )

    def _bin(self) -> str:
        comparisons = (
            f" + INT({sql.quoted(self.column)} > {sql.number(edge)})"
            for edge in self.edges[1:-1]
        )
        return f"IF({sql.is_finite(self.column)}, 0{''.join(comparisons)}, NULL)"

    def _edge(self, offset: int) -> str:
        return sql.element(
            sql.array(map(sql.number, self.edges)), f"{self._bin()} + {offset}"
        )
