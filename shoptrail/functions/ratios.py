"""Ratios of counts. By warehouse convention, a zero denominator yields 0 rather than null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if `denominator` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded half up to two decimal places, or 0 if `denominator` is 0.

    Uses decimal division because floating-point error could make an exact half round down.
    """
    unrounded = F.try_divide(
        numerator.cast("decimal(19,0)") * 100, denominator.cast("decimal(19,0)")
    )
    return F.coalesce(unrounded, F.lit(0)).cast("decimal(5,2)")
