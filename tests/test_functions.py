import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tabmine.functions import sql
from tabmine.functions.numeric import (
    digamma,
    hashed_normal,
    log_transform,
    parse_decimal,
    safe_divide,
)
from tabmine.operators import columns
from tests.support import assert_close, create_df_from_rows, create_df_from_columns

NAN = math.nan
INF = math.inf


def apply_column_function(spark, function, values):
    return [
        row[0]
        for row in create_df_from_columns(spark, x=values)
        .select(function(col("x")))
        .collect()
    ]


def test_sql_literals_round_trip(spark):
    values = [
        None,
        True,
        -(2**62),
        0.1 + 0.2,
        5e-324,
        -INF,
        "plain",
        "it's \\ ${env:HOME} `x`\n座",
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values
    for numbers in ([1 / 3, None, INF], [1 / 3, None, -INF] * 20):
        assert (
            spark.range(1).selectExpr(sql.number_array(numbers)).first()[0] == numbers
        )


def test_choice_returns_null_for_null_or_out_of_range_index(spark):
    assert apply_column_function(
        spark, lambda _: expr(sql.choice(["a", "b"], "x")), [1, None, 5]
    ) == ["b", None, None]


def test_parse_decimal_accepts_only_finite_decimal_numbers(spark):
    accepted = {" 31.5 ": 31.5, "-2": -2, "+.5": 0.5, "7.": 7, "3.1E+01": 31}
    rejected = [
        "",
        "27,5",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        "١",
        None,
    ]
    assert apply_column_function(spark, parse_decimal, [*accepted, *rejected]) == [
        *accepted.values(),
        *[None] * len(rejected),
    ]


def test_safe_divide_and_log_transform(spark):
    assert apply_column_function(
        spark, lambda x: safe_divide(lit(3), x), [2, 0, None]
    ) == [1.5, 0, None]
    assert apply_column_function(spark, log_transform, [1.0, 0.0, -1.0, None]) == [
        0,
        None,
        None,
        None,
    ]
    assert_close(
        apply_column_function(
            spark, lambda x: log_transform(x, (1e-12, 1)), [0.0, 7.0, None]
        ),
        [math.log(1e-12), 0, None],
    )


def test_digamma_matches_harmonic_numbers(spark):
    expected = [
        sum(1 / term for term in range(1, value)) - np.euler_gamma
        for value in (1, 2, 3, 1000)
    ]
    assert_close(apply_column_function(spark, digamma, [1, 2, 3, 1000]), expected)


def test_hashed_noise_is_standard_normal(spark):
    noise = np.array(
        apply_column_function(
            spark, lambda x: hashed_normal(x, seed=1), np.arange(20_000)
        )
    )
    assert_close(
        [noise.mean(), noise.std(), (np.abs(noise) < 1).mean()], [0, 1, 0.683], 0.02
    )


def test_normalize_columns_renames_and_validates_columns(spark):
    df = create_df_from_columns(spark, **{" BMI ": [1.0], "Birth Rate": ["high"]})
    assert columns.normalize_columns(df, numeric=["bmi"]).columns == [
        "bmi",
        "Birth Rate",
    ]
    with pytest.raises(ValueError, match=r"Missing columns \['age'\]"):
        columns.normalize_columns(df, required=["age"])
    with pytest.raises(ValueError, match="must be numeric"):
        columns.normalize_columns(df, numeric=["birth rate"])


def test_align_columns_conforms_to_the_training_schema(spark):
    aligned_df = columns.align_columns(
        create_df_from_columns(spark, B=["7"], extra=[1]),
        StructType.fromDDL("a double, b int"),
    )
    assert aligned_df.dtypes == [("a", "double"), ("b", "int")] and tuple(
        aligned_df.first()
    ) == (None, 7)


def test_coerce_numeric_nulls_or_rejects_invalid_values(spark):
    df = create_df_from_columns(spark, text=["1", "junk", None], number=[2.0, NAN, INF])
    assert list(map(tuple, columns.coerce_numeric(df, df.columns).collect())) == [
        (1, 2),
        (None, None),
        (None, None),
    ]
    with pytest.raises(SparkRuntimeException, match="text holds no int: junk"):
        columns.coerce_numeric(df, ["text"], "int", strict=True).collect()


def test_drops_incomplete_rows_and_assigns_unique_keys(spark):
    df = create_df_from_rows(
        spark,
        "`a.b` double, c string",
        (1.0, "x"),
        (1.0, "x"),
        (NAN, "x"),
        (-INF, "x"),
        (1.0, None),
    )
    keyed_df, key = columns.with_key(columns.drop_incomplete_rows(df, df.columns), None)
    assert len({row[key] for row in keyed_df.collect()}) == keyed_df.count() == 2
