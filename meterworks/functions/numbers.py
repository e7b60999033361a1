"""Strict number parsing for text cells.

Spark's casts accept more than the telemetry formats allow (`NaN`, `Infinity`,
`1.0` as an integer after truncation), so text is first matched against the
exact grammar and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and exponent, surrounded by optional whitespace.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A whole number with optional sign, surrounded by optional whitespace.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


# ASCII whitespace, as number parsers accept around a number.
_ASCII_WS = " \t\n\r\f\v"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(_ASCII_WS))


def finite_double(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else NULL."""
    parsed = strip_space(text).try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def strict_long(text: Column) -> Column:
    """The text as a bigint when it is a whole number in range, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), strip_space(text).try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """The text as an int when it is a whole number in range, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), strip_space(text).try_cast("int"))


def is_finite(value: Column) -> Column:
    """True for a double that is neither NULL, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
