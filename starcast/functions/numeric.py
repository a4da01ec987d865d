"""Column helpers for numeric values that may be null, non-finite or stored as strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, greatest, least, lit, rint, sqrt, when

_PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_ANY_NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, returning null for null. Supports Parquet predicate pushdown."""
    column = _to_column(value)
    return (column > -math.inf) & (column < math.inf)


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), _to_column(value))


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip a value to [low, high]. Preserves nulls, unlike `least` and `greatest` alone."""
    column = _to_column(value)
    return when(column.isNotNull(), least(greatest(column, lit(low)), lit(high)))


def at_nine_decimals(value: Column | str) -> Column:
    """Round to nine decimals for sorting and comparison, so that error from summation order does not break ties."""
    return rint(_to_column(value) * 1e9) / 1e9


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as " -4.50" as a double. Return null for any other text."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation as a double. Return null for any other text."""
    return when(text.rlike(_ANY_NUMBER), finite_or_null(text.try_cast("double")))


def squared(value: Column | str) -> Column:
    column = _to_column(value)
    return column * column


def root_mean_square(value: Column | str) -> Column:
    """Return an aggregate expression for the root mean square of the non-null values."""
    return sqrt(avg(squared(value)))
