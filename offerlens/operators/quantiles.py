"""Exact continuous quantiles that scale with skewed groups.

A quantile over n sorted values is the value at position q x (n - 1),
interpolated linearly between its neighbours.  Instead of gathering each
group's values into one buffer, the values are first counted per
``(group, slice, value)`` (a partial/final hash aggregate, so a hot group is
reduced map-side).  The counts are summed per range of values 1% wide and
accumulated over the ranges of a group; inside each range a window over its
distinct values completes the running count.  The rank-r value is the smallest
value whose cumulative count exceeds r.  No task holds more than the ranges of a
group or the distinct values of one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_N, _TOTAL, _CUM, _SLICE, _VALUE = "_q_n", "_q_total", "_q_cum", "_q_slice", "_q_value"
_RANGE, _FLAGGED = "_q_range", "_q_flagged"


def value_range(value: Column) -> Column:
    """Number of the range, 1% wide, that holds a value; rises with the value.
    Infinities have ranges of their own at both ends, before NaN."""
    infinite = F.abs(value) == F.lit(float("inf"))
    size = F.when(infinite, F.lit(1 << 39)).otherwise(
        F.floor(F.log(F.when(~infinite, F.abs(value))) * 100) + 100_000)
    return F.when(value == 0, F.lit(0)).when(F.isnan(value), F.lit(1 << 40)).otherwise(F.signum(value) * size).cast("long")


class QuantileFrame:
    """Value-frequency table of ``value`` per ``keys`` and optional slice.

    ``frame`` has one row per group, slice and distinct value (NULL values
    included, so row counts survive).  Aggregate with
    ``frame.groupBy(*keys).agg(...)`` using the column builders below.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], value: Column,
                 slice_col: Column | None = None, weight: Column | None = None,
                 flag: Column | None = None):
        self.keys = list(keys)
        w = F.lit(1).cast("long") if weight is None else weight.cast("long")
        counted = (df.select(*self.keys,
                             (F.lit(0) if slice_col is None else slice_col).alias(_SLICE),
                             value.alias(_VALUE), w.alias("_q_w"),
                             F.when(F.lit(False) if flag is None else flag, w).otherwise(F.lit(0)).alias(_FLAGGED))
                   .groupBy(*self.keys, _SLICE, _VALUE)
                   .agg(F.sum("_q_w").alias(_N), F.sum(_FLAGGED).alias(_FLAGGED)))
        valued = F.when(F.col(_VALUE).isNotNull(), F.col(_N)).otherwise(F.lit(0))
        ranged = counted.withColumn(_RANGE, value_range(F.col(_VALUE)))
        part = Window.partitionBy(*self.keys, _SLICE)
        lower = part.orderBy(F.col(_RANGE).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        in_range = [*self.keys, _SLICE, _RANGE]
        ranges = (ranged.groupBy(*in_range).agg(F.sum(valued).alias("_q_in_range"))
                  .select(*in_range, F.sum("_q_in_range").over(part).alias(_TOTAL),
                          F.coalesce(F.sum("_q_in_range").over(lower), F.lit(0)).alias("_q_lower")))
        running = Window.partitionBy(*in_range).orderBy(F.col(_VALUE).asc_nulls_last()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        self.frame = (join_on_keys(ranged, ranges, in_range)
                      .withColumn(_CUM, F.col("_q_lower") + F.sum(valued).over(running))
                      .drop(_RANGE, "_q_lower"))

    def _in_slice(self, slice_value) -> Column:
        return F.lit(True) if slice_value is None else (F.col(_SLICE) == F.lit(slice_value))

    def rows(self, slice_value=None) -> Column:
        """Number of rows (weights) of the slice, NULL values included."""
        return F.coalesce(F.sum(F.when(self._in_slice(slice_value), F.col(_N))), F.lit(0)).cast("long")

    def flagged(self) -> Column:
        """Number of rows (weights) for which ``flag`` holds."""
        return F.sum(_FLAGGED).cast("long")

    def count(self, slice_value=None) -> Column:
        """Number of non-NULL values of the slice."""
        cond = self._in_slice(slice_value) & F.col(_VALUE).isNotNull()
        return F.coalesce(F.sum(F.when(cond, F.col(_N))), F.lit(0)).cast("long")

    def mean(self, slice_value=None) -> Column:
        cond = self._in_slice(slice_value) & F.col(_VALUE).isNotNull()
        total = F.sum(F.when(cond, F.col(_VALUE).cast("double") * F.col(_N)))
        return F.try_divide(total, F.sum(F.when(cond, F.col(_N))).cast("double"))

    def min(self, slice_value=None) -> Column:
        return F.min(F.when(self._in_slice(slice_value), F.col(_VALUE)))

    def max(self, slice_value=None) -> Column:
        return F.max(F.when(self._in_slice(slice_value), F.col(_VALUE)))

    def quantile(self, q: float, slice_value=None) -> Column:
        """Continuous quantile ``q`` of the slice's non-NULL values; between a finite
        and an infinite value it is infinite."""
        if not 0.0 <= q <= 1.0:
            raise ValueError("quantile must lie in [0, 1]")
        cond = self._in_slice(slice_value) & F.col(_VALUE).isNotNull()
        pos = (F.col(_TOTAL) - F.lit(1)).cast("double") * F.lit(float(q))
        lo = F.min(F.when(cond & (F.col(_CUM) > F.floor(pos)), F.col(_VALUE)))
        hi = F.min(F.when(cond & (F.col(_CUM) > F.ceil(pos)), F.col(_VALUE)))
        frac = F.max(F.when(cond, pos - F.floor(pos)))
        apart = hi - lo
        return (F.when((hi == lo) | (frac == 0), lo).when(F.abs(apart) == F.lit(float("inf")), lo + hi)
                .otherwise(lo + apart * frac))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL model name is a
    group of its own).  The result keeps ``left``'s key columns."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    rest = [c for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns],
                                       *[F.col(f"_r.{c}") for c in rest])
