"""Numeric column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero.

    Written as ``floor(|x| * 10^d + 0.5) / 10^d`` with the sign restored, so
    the result is the same in every engine that evaluates it on doubles
    (Spark's ``round`` works on the decimal text instead and differs on
    values such as 1.005).  Values too large to have such decimals, infinity
    included, stay as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    rounded = F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(c) < F.lit(2.0 ** 52 / scale), rounded).otherwise(c)


def percent(part: Column, whole: Column, digits: int | None = None) -> Column:
    """100 x part / whole as a double; NULL when whole is 0 or NULL."""
    value = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return value if digits is None else round_half_up(value, digits)


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def occupancy(rented: Column, available: Column) -> Column:
    """rented / (rented + available); NULL when both are 0."""
    return ratio(rented, rented + available)


# Prices below this are summed as decimals; a sum of 10^11 of them still fits.
LARGEST_EXACT = 1e9


def exact_sum_parts(col: Column | str) -> tuple[Column, Column, Column]:
    """Sum of the ordinary values of a price column as a decimal, sum of the extreme ones
    (infinity included) as a double, and the number of both.  NaN counts as missing."""
    c = F.col(col) if isinstance(col, str) else col
    known = F.nanvl(c.cast("double"), F.lit(None))
    ordinary = F.abs(known) < F.lit(LARGEST_EXACT)
    # The cast sees only ordinary values, so none can overflow.
    exact = F.when(ordinary, known).otherwise(F.lit(None)).cast("decimal(28,18)")
    return F.sum(exact), F.sum(F.when(~ordinary, known)), F.count(known)


def mean_of_parts(exact: Column, extreme: Column, count: Column) -> Column:
    """Mean from the results of :func:`exact_sum_parts`; NULL without values."""
    total = F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(extreme, F.lit(0.0))
    return F.try_divide(total, count.cast("double"))


def exact_mean(col: Column | str) -> Column:
    """Mean of a price column, summed as a decimal so the order of
    summation cannot move a rounding tie.  NaN counts as missing; one infinite
    price makes the mean infinite, two of opposite sign make it NaN."""
    return mean_of_parts(*exact_sum_parts(col))


def count_when(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
