"""Rounding and ratio expressions that are well defined on empty input, including in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, lit, nanvl, rint, try_divide


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return nanvl(value, lit(None))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, and scale back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimals; null if ``total`` is 0 or null."""
    return round_half_even(try_divide(part * 100.0, total), 2)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def double_literal(value: float | None) -> Column:
    """Return a literal of type ``double``, even if the value is null."""
    return lit(value).cast("double")


def sigmoid(score: Column) -> Column:
    """Map a score to a probability with the logistic function."""
    return 1.0 / (1.0 + exp(-score))
