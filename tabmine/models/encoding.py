"""One-hot encoding and feature vector assembly from numeric and categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmine.functions import sql
from tabmine.models.base import Fitted, Learner
from tabmine.models.imputation import SimpleImputer
from tabmine.models.scaling import StandardScaler
from tabmine.operators.statistics import level_counts

MAX_ONE_HOT_COLUMNS = 2_000


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """Learns the exact non-null levels of each categorical column. No reference level is dropped."""

    columns: Sequence[str]
    max_levels: int = MAX_ONE_HOT_COLUMNS

    def _fit(self, df: DataFrame) -> "OneHotModel":
        return OneHotModel(
            {
                name: list(counts)
                for name, counts in level_counts(
                    df, self.columns, self.max_levels
                ).items()
            }
        )


@dataclass(eq=False)
class OneHotModel(Fitted):
    """``transform`` drops the categorical columns and appends 0/1 indicator columns named ``<column>_<level>``.

    A null or unseen level is encoded as all zeros. Levels that differ only in case produce column names that
    are ambiguous unless ``spark.sql.caseSensitive`` is enabled; ``with_flags`` avoids this by using an array.
    """

    levels: dict[str, list[str]]

    def _transform(self, df: DataFrame) -> DataFrame:
        passthrough_cols = (
            sql.quoted(name) for name in df.columns if name not in self.levels
        )
        return df.selectExpr(
            *passthrough_cols,
            *(f"{expr} AS {sql.quoted(name)}" for name, expr in self.flags()),
        )

    def with_flags(self, df: DataFrame) -> DataFrame:
        """Add the indicators as a single ``flags`` array, and the names of those equal to 1 as ``hot_columns``."""
        flags_expr = f"CAST({sql.array(expr for _, expr in self.flags())} AS array<int>) AS flags"
        return df.selectExpr("*", flags_expr, f"{self.hot_columns()} AS hot_columns")

    def hot_columns(self) -> str:
        """Return SQL for the names of a row's indicators that equal 1."""
        name_exprs = (
            f"IF(array_contains({sql.array(map(sql.literal, levels))}, STRING({sql.quoted(name)})),"
            f" concat({sql.literal(name + '_')}, {sql.quoted(name)}), NULL)"
            for name, levels in self.levels.items()
            if levels
        )
        return f"CAST(array_compact({sql.array(name_exprs)}) AS array<string>)"

    def level_number(self, name: str) -> str:
        """Return SQL for the one-based index of a row's level in column ``name``, or 0 if null or unseen."""
        levels_expr = (
            f"CAST({sql.array(map(sql.literal, self.levels[name]))} AS array<string>)"
        )
        return f"coalesce(array_position({levels_expr}, STRING({sql.quoted(name)})), 0)"

    def flags(self) -> list[tuple[str, str]]:
        """Return the name and SQL expression of each indicator, ordered by source column and then by level."""
        return [
            (
                f"{name}_{level}",
                f"INT(STRING({sql.quoted(name)}) <=> {sql.literal(level)})",
            )
            for name, levels in self.levels.items()
            for level in levels
        ]


@dataclass(eq=False)
class FeatureAssembler(Learner):
    """Assembles numeric columns, followed by one-hot encoded categorical columns, into one array column."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    output: str = "features"
    max_levels: int = MAX_ONE_HOT_COLUMNS

    def _fit(self, df: DataFrame) -> "FeatureAssemblerModel":
        levels = OneHotEncoder(self.categorical, self.max_levels).fit(df).levels
        return FeatureAssemblerModel(list(self.numeric), levels, self.output)


@dataclass(eq=False)
class FeatureAssemblerModel(Fitted):
    """``transform`` adds the ``array<double>`` feature column and keeps all other columns."""

    numeric: list[str]
    levels: dict[str, list[str]]
    output: str

    def _transform(self, df: DataFrame) -> DataFrame:
        feature_exprs = [
            *map(sql.quoted, self.numeric),
            *(expr for _, expr in OneHotModel(self.levels).flags()),
        ]
        return df.withColumn(
            self.output, F.expr(sql.array(f"DOUBLE({expr})" for expr in feature_exprs))
        )


def mixed_features(
    numeric: Sequence[str], categorical: Sequence[str], output: str = "features"
) -> Pipeline:
    """Build a pipeline that assembles median-imputed z-scores, then mode-imputed, one-hot encoded categoricals."""
    return Pipeline(
        stages=[
            SimpleImputer(numeric, categorical),
            StandardScaler(numeric),
            FeatureAssembler(numeric, categorical, output),
        ]
    )
