"""Lenient numeric coercion that never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattgap.functions.text import strip_ws

# A plain number: digits with an optional '.digits' fraction, nothing else.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"
# A decimal number as programs write it: sign, fraction and exponent are optional.
DECIMAL_NUMBER = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def plain_number(col: Column) -> Column:
    """The trimmed text as a double when it is a plain number, else NULL."""
    text = strip_ws(col)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def half_even_int(col: Column) -> Column:
    """Plain-number text rounded half to even to an int ('2.5' -> 2, '3.5' -> 4)."""
    return F.bround(plain_number(col), 0).try_cast("int")


def nan_to_null(col: Column) -> Column:
    """NaN is a missing value, not a number."""
    return F.when(~F.isnan(col), col)


def digits(col: Column) -> Column:
    """Only the ASCII digits of the text ('' when none)."""
    return F.regexp_replace(col, "[^0-9]", "")
