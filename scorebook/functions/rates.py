"""Rate expressions over counts. Arguments are column names or SQL terms; division by zero returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def per_over(runs: str, balls: str) -> Column:
    """Return runs per six balls."""
    return expr(f"try_divide(6 * {runs}, {balls})")


def per_hundred(numerator: str, denominator: str) -> Column:
    """Return the unrounded rate per hundred."""
    return expr(f"try_divide(100 * {numerator}, {denominator})")


def rounded_per_hundred(numerator: str, denominator: str) -> Column:
    """Return `per_hundred` to two decimal places, rounding half away from zero.

    Uses integer arithmetic: in floating point, 23 / 160 as a percentage falls just below 14.375.
    """
    hundredths_sql = f"(20000 * cast(abs({numerator}) AS decimal(20)) + {denominator}) div nullif(2 * {denominator}, 0)"
    return expr(f"if({numerator} < 0, -1, 1) * ({hundredths_sql}) / 100D")
