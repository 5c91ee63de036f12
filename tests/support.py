"""Test helpers for creating and comparing DataFrames."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabmine.operators.summaries import create_local_dataframe


def query_test(query):
    """Parametrize a test with a query, whose output is available through the ``result`` fixture."""
    return pytest.mark.parametrize("query", [query], ids=[query.__name__])


def create_df_from_columns(spark, **columns):
    """Create a Spark DataFrame from column arrays. NaN is preserved, and ``None`` becomes null."""
    return spark.createDataFrame(pa.table(columns))


def create_points_df(spark, points, **columns):
    """Return a DataFrame with an ``id`` and one ``x<n>`` column per coordinate, plus the coordinate column names."""
    coordinates = {
        f"x{axis}": values for axis, values in enumerate(np.asarray(points, float).T)
    }
    return create_df_from_columns(
        spark, **{"id": np.arange(len(points)), **coordinates, **columns}
    ), list(coordinates)


def create_df_from_rows(spark, schema, *rows):
    return create_local_dataframe(spark, rows, schema)


def to_pandas(df, *sort_cols) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, sorted by the given columns."""
    pdf = (df if isinstance(df, pa.Table) else df.toArrow()).to_pandas()
    return (
        pdf.sort_values(list(sort_cols), kind="stable", ignore_index=True)
        if sort_cols
        else pdf
    )


def assert_close(actual, expected, tolerance=1e-8):
    np.testing.assert_allclose(
        np.asarray(actual, float),
        np.asarray(expected, float),
        rtol=tolerance,
        atol=tolerance,
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that two tables have the same columns and rows, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _same(got, wanted), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[list]:
    def format_value(value) -> str:
        if isinstance(value, list):
            return str(list(map(format_value, value)))
        if isinstance(value, datetime):
            return str(value.timestamp())
        return (
            f"{round(value, 6) + 0.0:.5g}" if isinstance(value, float) else str(value)
        )

    def sort_key(row: list) -> list[str]:
        return [
            format_value(value)
            for value in sorted(
                row, key=lambda value: value is None or isinstance(value, float)
            )
        ]

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _same(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_same, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
