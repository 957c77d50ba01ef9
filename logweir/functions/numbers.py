"""Strict numeric parsing and division with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``, or return null if invalid or out of range."""
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast(data_type))


def parse_finite_double(text: Column) -> Column:
    """Parse a decimal string with optional sign, fraction and exponent as a finite double, or return null."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(value) < float("inf")), value)


def to_decimal(value: Column) -> Column:
    """Cast a bigint to decimal to avoid overflow or precision loss when multiplying or dividing two values."""
    return value.cast("decimal(19,0)")


def divide_and_round(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers as decimals with half-even rounding. Return 0 unless the denominator is positive.

    Doubles cannot reliably detect rounding ties. The 19 decimal places used here detect them exactly
    for denominators up to ``10 ** (19 - scale)``.
    """
    return F.when(
        denominator > 0,
        F.bround(to_decimal(numerator) / to_decimal(denominator), scale),
    ).otherwise(0)


def rate(numerator: Column, denominator: Column) -> Column:
    """Compute a ratio for reports, rounded half-even to six decimal places, or 0 if the denominator is 0."""
    return divide_and_round(numerator, denominator, 6).cast("double")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform integer division on a non-negative value."""
    return F.call_function("div", value, F.lit(divisor))
