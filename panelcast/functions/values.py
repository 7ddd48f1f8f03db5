"""Helpers for cleaning numeric values and converting between the original and log scales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, isnan, log1p, try_divide, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    return when(~isnan(value), as_column(value))


def to_log(units: Column | str) -> Column:
    """Return ln(1 + units), or null where the result is undefined or not finite."""
    return log1p(finite_or_null(units))


def to_units(log_value: Column | str) -> Column:
    """Invert `to_log` without rounding or clipping."""
    return expm1(log_value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null where the denominator is 0."""
    return 100 * try_divide(numerator, denominator)
