"""Exact money and ratio arithmetic.

Money is decimal cents, so sums are exact and independent of partitioning. Ratios are
rounded half away from zero in integer arithmetic, so a mean or share is the exactly
rounded value of the true fraction, not a rounding of an already rounded quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.sources.schemas import CENTS, FRACTION

WIDE_INT = "decimal(38,0)"


def cents(value: Column | str) -> Column:
    """A stored money amount as decimal(18,2), rounded half-up; NULL stays NULL, a value out of range fails."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast(CENTS)


def fraction(value: Column | str) -> Column:
    """A stored discount as decimal(5,4) (0.05 becomes 0.0500); NULL stays NULL, a value out of range fails."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast(FRACTION)


def units(value: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` places as a whole number of its smallest unit."""
    c = F.col(value) if isinstance(value, str) else value
    return (c * F.lit(10**scale)).cast(WIDE_INT)


def rounded_ratio(numerator: Column, denominator: Column, places: int,
                  scale_up: int = 1, scale_down: int = 1) -> Column:
    """``numerator * scale_up / (denominator * scale_down)`` rounded half away from zero.

    Both operands must be whole numbers (use :func:`units`). The result is a
    ``decimal(38, places)``; it is NULL when the denominator is NULL or zero.
    """
    n = numerator.cast(WIDE_INT) * F.lit(scale_up * 10**places).cast(WIDE_INT)
    d = denominator.cast(WIDE_INT) * F.lit(scale_down).cast(WIDE_INT)
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    quotient = ((a - a % b) / b).cast(WIDE_INT)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -quotient).otherwise(quotient)
    result = (signed / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(d.isNotNull() & (d != 0), result)


def money_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """Mean amount: decimal-cent ``total`` over a whole ``count``, rounded to ``places``."""
    return rounded_ratio(units(total, 2), count, places, scale_down=100)


def share_pct(part: Column, whole: Column, places: int = 1) -> Column:
    """``part / whole * 100`` for two decimal-cent amounts, rounded to ``places``."""
    return rounded_ratio(units(part, 2), units(whole, 2), places, scale_up=100)


def growth_pct(current: Column, previous: Column, places: int = 1) -> Column:
    """``(current - previous) / previous * 100`` of two cent amounts; NULL if previous is NULL or 0."""
    return rounded_ratio(units(current - previous, 2), units(previous, 2), places, scale_up=100)


def as_double(value: Column | str) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("double")


def dollars_label(amount: Column, places: int = 0) -> Column:
    """``$1,235``-style label: rounded half to even, comma thousands separators."""
    return F.concat(F.lit("$"), F.format_number(amount, places))


def count_label(value: Column) -> Column:
    """``1,234``-style label of a whole number."""
    return F.format_number(value, 0)
