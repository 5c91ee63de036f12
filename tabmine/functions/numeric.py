"""Numeric expressions with explicit handling of division by zero, logs of non-positive values and numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    ln,
    nanvl,
    pi,
    pmod,
    sqrt,
    trim,
    try_divide,
    when,
    xxhash64,
)

# Full-match patterns for optionally signed ASCII numbers. Decimals also allow a decimal point and an exponent.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_MANTISSA_SCALE = 2**52


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))


def log_transform(value: Column, clip: tuple[float, float] | None = None) -> Column:
    """Return the natural log, optionally clipping the value first. Null and non-positive values yield null."""
    if clip is not None:
        low, high = clip
        value = when(value < low, low).when(value > high, high).otherwise(value)
    return ln(value)


def parse_decimal(text: Column) -> Column:
    """Trim spaces and parse the text as a finite double, returning null if it is invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal notation.
    """
    trimmed = trim(text)
    value = when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))
    # Modulo infinity preserves finite values and turns overflows into NaN without parsing the text twice.
    return nanvl(value % float("inf"), lit(None))


def hashed_uniform(*keys: Column, seed: int) -> Column:
    """Hash the keys and seed to a uniform value in (0, 1), which is deterministic across task retries."""
    return (
        pmod(xxhash64(lit(seed), *keys), lit(_MANTISSA_SCALE)) + 0.5
    ) / _MANTISSA_SCALE


def hashed_normal(*keys: Column, seed: int) -> Column:
    """Hash the keys and seed to a deterministic standard normal value (Box-Muller transform)."""
    radius = sqrt(-2.0 * ln(hashed_uniform(*keys, seed=2 * seed)))
    return radius * cos(2.0 * pi() * hashed_uniform(*keys, seed=2 * seed + 1))


def digamma(value: Column) -> Column:
    """Approximate the digamma function for values of at least 1, to about nine decimal places.

    Six recurrence steps shift the argument into the range where the asymptotic series is accurate.
    """
    shifted = value + 6.0
    inverse_square = 1.0 / (shifted * shifted)
    series = inverse_square * (
        1 / 12 - inverse_square * (1 / 120 - inverse_square / 252)
    )
    recurrence_sum = sum(1.0 / (value + float(step)) for step in range(6))
    return ln(shifted) - 0.5 / shifted - series - recurrence_sum
