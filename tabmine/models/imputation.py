"""Per-column imputation of missing values by median, mode or regression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmine.functions import sql
from tabmine.models.base import Fitted, Learner
from tabmine.models.regression import LinearModel, LinearRegression
from tabmine.operators.columns import with_expressions
from tabmine.operators.quantiles import medians
from tabmine.operators.statistics import unpivot_as_strings

FILLED_COLUMNS = "filled_columns"


@dataclass(eq=False)
class SimpleImputer(Learner):
    """Learns the exact median of each numeric column and the mode of each categorical column.

    Ties for the mode are broken by the smallest level.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> "SimpleImputerModel":
        modes = dict.fromkeys(self.categorical)
        if modes:
            counts_df = (
                unpivot_as_strings(df, self.categorical)
                .groupBy("position", "level")
                .count()
            )
            modes_df = counts_df.groupBy("position").agg(
                F.expr("min(struct(-count, level)).level")
            )
            modes |= {
                self.categorical[position]: level
                for position, level in modes_df.collect()
            }
        return SimpleImputerModel(medians(df, self.numeric), modes)


@dataclass(eq=False)
class SimpleImputerModel(Fitted):
    """``transform`` imputes missing values and lists each row's imputed columns in ``filled_columns``.

    Numeric columns are cast to double and categorical columns to string. Missing values stay null in columns
    that had no observed values during fitting.
    """

    medians: dict[str, float | None]
    modes: dict[str, str | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        value_exprs = {name: sql.finite(name) for name in self.medians} | {
            name: f"STRING({sql.quoted(name)})" for name in self.modes
        }
        fill_values = self.medians | self.modes
        imputed = {
            name: f"coalesce({expr}, {sql.literal(fill_values[name])})"
            for name, expr in value_exprs.items()
        }
        null_checks = {
            name: f"{expr} IS NULL"
            for name, expr in value_exprs.items()
            if fill_values[name] is not None
        }
        return with_expressions(
            df, {**imputed, FILLED_COLUMNS: sql.names_where(null_checks)}
        )


@dataclass(eq=False)
class RegressionImputer(Learner):
    """Fits a linear regression for ``target``, imputing missing predictors with their training medians.

    If ``overwrite`` is true, predictions also replace existing target values.
    """

    target: str
    predictors: Sequence[str]
    overwrite: bool = True

    def _fit(self, df: DataFrame) -> "RegressionImputerModel":
        imputer = SimpleImputer(self.predictors).fit(df)
        observed_predictors = [
            name for name, median in imputer.medians.items() if median is not None
        ]
        linear_model = LinearRegression(
            observed_predictors, self.target, self.target
        ).fit(imputer.transform(df))
        return RegressionImputerModel(imputer.medians, linear_model, self.overwrite)


@dataclass(eq=False)
class RegressionImputerModel(Fitted):
    """``transform`` writes only the target column. Columns missing from the input are treated as all null."""

    medians: dict[str, float | None]
    line: LinearModel
    overwrite: bool

    def _transform(self, df: DataFrame) -> DataFrame:
        def finite_or_null(name: str) -> str:
            return (
                sql.finite(name)
                if name.lower() in map(str.lower, df.columns)
                else "NULL"
            )

        predictors = (
            f"coalesce({finite_or_null(name)}, {sql.number(self.medians[name])})"
            for name in self.line.slopes
        )
        prediction = sql.weighted_sum(
            predictors, self.line.slopes.values(), self.line.intercept
        )
        target = self.line.output
        return with_expressions(
            df,
            {
                target: (
                    prediction
                    if self.overwrite
                    else f"coalesce({finite_or_null(target)}, {prediction})"
                )
            },
        )
