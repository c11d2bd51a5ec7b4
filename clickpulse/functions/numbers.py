"""Lenient number parsing and report arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numbers as JSON writes them or as plain numeric text ('4.5', '-3', '1e3').
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Whole numbers only ('3', '-1').
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def lenient_double(text: Column) -> Column:
    """A JSON number or numeric text as a double; any other value, also one too large for a double, is NULL."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def lenient_int(text: Column) -> Column:
    """A JSON integer or integer text as an int; fractions, overflow and other text are NULL."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def lenient_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def percent_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100, rounded to one decimal with halves to even.

    NULL when the denominator is 0 (try_divide) instead of an infinite or NaN rate.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.bround(F.try_divide(n.cast("double"), d.cast("double")) * F.lit(100.0), 1)


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """The producer's line total: price x quantity rounded to cents."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.bround(p * q, 2)
