"""Helpers for selecting, validating and casting DataFrame columns."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tabmine.functions import sql
from tabmine.functions.numeric import parse_decimal
from tabmine.session import materialize_checkpoint

BYTE_ORDER_MARK = "\ufeff"
ROW_ID = "row_id"


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, StringType, exclude)


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the given columns, deduplicating the names and quoting them to allow special characters."""
    return df.selectExpr(*map(sql.quoted, dict.fromkeys(names)))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from ``{name: SQL expression}`` in a single projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def with_expressions_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add expensive columns from ``{name: SQL expression}`` without repeated evaluation.

    Spark would inline a projection's expressions into every downstream filter on them; the output of a
    single-row generator is evaluated exactly once.
    """
    return df.drop(*expressions).selectExpr("*", sql.rows([expressions]))


def find_column(df: DataFrame, name: str) -> str:
    """Resolve ``name`` case-insensitively and return the column name as it appears in the schema."""
    for column in df.columns:
        if column.lower() == name.lower():
            return column
    raise ValueError(f"Missing column {name!r}; the table has {df.columns}.")


def normalize_columns(
    df: DataFrame, required: Sequence[str] = (), numeric: Sequence[str] = ()
) -> DataFrame:
    """Trim column names, then rename the ``required`` and ``numeric`` columns to the given case and validate them.

    Matching is case-insensitive. Raises ``ValueError`` listing the missing or non-numeric columns.
    """
    canonical_names = {name.lower(): name for name in [*required, *numeric]}
    trimmed_names = [name.removeprefix(BYTE_ORDER_MARK).strip() for name in df.columns]
    df = df.toDF(*(canonical_names.get(name.lower(), name) for name in trimmed_names))
    if missing := [name for name in canonical_names.values() if name not in df.columns]:
        raise ValueError(f"Missing columns {missing}; the table has {trimmed_names}.")
    if non_numeric := [name for name in numeric if name not in numeric_columns(df)]:
        raise ValueError(f"Columns {non_numeric} must be numeric.")
    return df


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to conform to ``schema``. Names match case-insensitively; missing columns are null."""
    source_names = {name.lower(): name for name in df.columns}

    def align_field(field: StructField):
        source = source_names.get(field.name.lower())
        return (
            (sql.column(source) if source else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
        )

    return df.select(*map(align_field, schema))


def coerce_numeric(
    df: DataFrame,
    columns: Sequence[str],
    sql_type: str = "double",
    strict: bool = False,
) -> DataFrame:
    """Cast columns to a numeric type. Invalid or non-finite values become null, or raise an error if ``strict``."""
    string_cols = text_columns(df)

    def cast_column(name: str):
        source = sql.column(name)
        value = (
            parse_decimal(source) if name in string_cols else F.expr(sql.finite(name))
        ).try_cast(sql_type)
        if not strict:
            return value
        error_message = concat(
            lit(f"Column {name} holds no {sql_type}: "), source.cast("string")
        )
        return when(source.isNotNull(), coalesce(value, raise_error(error_message)))

    return df.withColumns({name: cast_column(name) for name in columns})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = _columns_of_type(df, DoubleType | FloatType)
    return with_expressions(
        df,
        {
            name: f"IF({sql.is_finite(name)}, {sql.quoted(name)}, NULL)"
            for name in float_cols
        },
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or a non-finite floating-point value in any of ``columns``."""
    float_cols = _columns_of_type(df, DoubleType | FloatType)
    predicates = (
        sql.is_finite(name) if name in float_cols else f"{sql.quoted(name)} IS NOT NULL"
        for name in columns
    )
    return df.filter(sql.all_of(predicates))


def with_key(df: DataFrame, key: str | None) -> tuple[DataFrame, str]:
    """Return the DataFrame and the name of its key column.

    If ``key`` is ``None``, add a surrogate key and checkpoint the result so the generated IDs stay stable.
    """
    if key is not None:
        return df, key
    return (
        materialize_checkpoint(
            df.selectExpr(f"monotonically_increasing_id() AS {ROW_ID}", "*")
        ),
        ROW_ID,
    )


def union_runs(runs: Mapping[str | int, DataFrame], run_col: str) -> DataFrame:
    """Union DataFrames with the same columns, recording each row's source run in a leading ``run_col`` column."""
    tagged_dfs = (
        df.selectExpr(f"{sql.literal(name)} AS {sql.quoted(run_col)}", "*")
        for name, df in runs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _columns_of_type(
    df: DataFrame, data_type, exclude: Collection[str] = ()
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]
