"""Numeric parsing and arithmetic that handle dirty sensor values safely."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    lit,
    nanvl,
    nullif,
    rint,
    stddev_pop,
    try_divide,
    when,
)

_DECIMAL_NUMERAL = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INFINITY = r"(?i)\A *+[+-]?inf(inity)? *+\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity. Supports Parquet pushdown."""
    return (value > -math.inf) & (value < math.inf)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, optionally padded with spaces; return null for any other string.

    A plain cast would also accept `NaN`, `Infinity`, hexadecimal floats and suffixes such as `5d`.
    """
    value = when(text.rlike(_DECIMAL_NUMERAL), text.try_cast("double"))
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def parse_unbounded(text: Column) -> Column:
    """Parse a number like `parse_number`, but allow infinite values."""
    return when(
        text.rlike(_DECIMAL_NUMERAL) | text.rlike(_INFINITY), text.try_cast("double")
    )


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Nulls are preserved, whereas `least` and `greatest` would skip them."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round in binary floating point, as NumPy does. `bround` rounds the decimal representation and can differ."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_down(value: Column, step: float) -> Column:
    """Round `value` down to a multiple of `step`. Unlike `floor`, this is not limited to the 64-bit integer range."""
    remainder = value % step
    return value - remainder - when(remainder < 0, step).otherwise(0.0)


def has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, without the rounding error of a variance."""
    return F.min(name) < F.max(name)


def pearson(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate; null if either column is constant, where `corr` would raise."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]
