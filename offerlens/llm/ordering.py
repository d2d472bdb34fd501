"""Numbering the rows of a table in a given order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import stored

_IN_TASK = 33  # Bits in which monotonically_increasing_id counts the rows of one task.


def in_order(rows: DataFrame, *keys, label: str = "in-order") -> DataFrame:
    """``rows`` with their ``place`` (from 0) in the order of ``keys``.

    The rows are range-sorted and stored once, so rows with equal keys keep their places
    however often the result is read.  A row's place is its place within its range plus the
    sizes of the ranges before; only these sizes, one per range, meet in one task.
    """
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_slot", F.monotonically_increasing_id()), label)
    part = F.shiftright("_slot", _IN_TASK)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
             .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    place = F.col("_before") + F.col("_slot").bitwiseAND(F.lit((1 << _IN_TASK) - 1))
    return (ranged.join(F.broadcast(sizes), part == F.col("_part"))
            .withColumn("place", place).drop("_slot", "_part", "_before"))
