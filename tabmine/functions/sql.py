"""Helpers for building Spark SQL expression strings.

Fitted models compile to large arithmetic expressions. Passing Spark one string per output column is far cheaper
than building the same expression tree node by node from Python.
"""

import json
import math
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col

_MAX_INLINE_LITERALS = 32
_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .-]*")


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name. Unlike in ``F.col``, dots do not access nested fields."""
    return col(quoted(name))


def number(value: float | None) -> str:
    """Format a double literal at full precision. ``None`` and NaN become null."""
    if value is None or math.isnan(value):
        return "DOUBLE(NULL)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"DOUBLE('{float(value)}')"
    )


def literal(value: str | bool | int | float | None) -> str:
    """Format a SQL literal. Strings that may need escaping are hex-encoded so parser settings cannot alter them."""
    if isinstance(value, np.generic):
        value = value.item()
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"STRING(X'{value.encode().hex()}')"
        )
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, float):
        return number(value)
    raise TypeError(
        f"Expected text, a number or a boolean, not {type(value).__name__}."
    )


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def number_array(
    values: Sequence[float] | np.ndarray, element_type: str = "double"
) -> str:
    """Build a flat array literal of any length that Spark constant-folds before code generation."""
    values = np.ravel(values).tolist()
    if len(values) <= _MAX_INLINE_LITERALS:
        return f"CAST({array(map(literal, values))} AS array<{element_type}>)"
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"


def element(array_expr: str, index_expr: str) -> str:
    """Look up an array element by a zero-based index expression. A null or out-of-range index yields null."""
    return f"get({array_expr}, INT({index_expr}))"


def choice(options: Iterable[str | bool | int | float | None], index_expr: str) -> str:
    """Select one of several literals by an index expression."""
    return element(array(map(literal, options)), index_expr)


def finite(name: str) -> str:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return f"IF({is_finite(name)}, DOUBLE({quoted(name)}), NULL)"


def is_finite(name: str) -> str:
    """Build a predicate that is true for finite values and null for nulls. Spark orders NaN above infinity."""
    return f"abs(DOUBLE({quoted(name)})) < DOUBLE('inf')"


def is_set(name: str) -> str:
    """Build a null-safe predicate that is true if a flag is 1 or true, and false otherwise."""
    return f"DOUBLE({quoted(name)}) <=> 1"


def feature_array(features: str | Sequence[str]) -> str:
    """Assemble the features into an ``array<double>``. A single string names an existing array column."""
    if isinstance(features, str):
        return f"CAST({quoted(features)} AS array<double>)"
    return array(f"DOUBLE({quoted(name)})" for name in features)


def feature_expressions(features: str | Sequence[str], n_features: int) -> list[str]:
    """Return one expression per feature; the counterpart of ``feature_array``."""
    if isinstance(features, str):
        return [f"{quoted(features)}[{index}]" for index in range(n_features)]
    return [quoted(name) for name in features]


def weighted_sum(
    terms: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Build the expression ``intercept + sum(weight * term)``."""
    products = [
        f"{number(weight)} * ({term})"
        for term, weight in zip(terms, weights, strict=True)
    ]
    return f"({' + '.join([number(intercept), *products])})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``, or return ``TRUE`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "TRUE"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``, or return ``FALSE`` if there are none."""
    return " OR ".join(f"({condition})" for condition in conditions) or "FALSE"


def names_where(conditions: dict[str, str]) -> str:
    """Build an array of the keys whose condition is true, preserving their order."""
    names = array(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"CAST(array_compact({names}) AS array<string>)"


def rows(records: Iterable[dict[str, str]]) -> str:
    """Build an ``inline`` generator that emits one row per ``{column name: expression}`` record."""
    structs = (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in record.items())
        + ")"
        for record in records
    )
    return f"inline({array(structs)})"
