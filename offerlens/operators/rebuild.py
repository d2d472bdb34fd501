"""One complete offer table from sources that lack columns and repeat rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.schema import SNAPSHOT_COLUMNS

TIER_FLAGS = ("verified", "deverified")


def state_from_flags() -> Column:
    """Availability state that the ``rentable`` and ``rented`` flags imply."""
    rentable, rented = F.col("rentable"), F.col("rented")
    return (F.when(rented == 1, F.lit("rented")).when((rentable == 1) & (rented == 0), F.lit("available"))
            .when((rentable == 0) & (rented == 0), F.lit("unavailable")).otherwise(F.lit("unknown")))


def nearest_flags(offers: DataFrame, flags: Sequence[str] = TIER_FLAGS) -> DataFrame:
    """Per machine and poll, the value of each flag there or else at the machine's nearest later
    poll that has one, else at its nearest earlier one; of several values the largest.

    The windows run over one row per machine and poll, and machine 0, which mixes
    unrelated machines, is left out."""
    polls = offers.where("machine_id != 0").groupBy("machine_id", "ts").agg(*[F.max(c).alias(c) for c in flags])
    # Both frames grow from row to row; one that reaches to the machine's end would be read again for each of its polls.
    machine, so_far = Window.partitionBy("machine_id"), (Window.unboundedPreceding, Window.currentRow)
    later, earlier = machine.orderBy(F.desc("ts")).rowsBetween(*so_far), machine.orderBy("ts").rowsBetween(*so_far)
    return polls.select("machine_id", "ts", *[
        F.coalesce(F.last(c, ignorenulls=True).over(later), F.last(c, ignorenulls=True).over(earlier)).alias(c) for c in flags])


def complete_offers(offers: DataFrame) -> DataFrame:
    """Offer rows with their missing states and tier flags filled, each distinct row once.

    A missing state follows from the flags of its row.  A missing tier flag comes from the same
    machine (:func:`nearest_flags`, given values only) or is 0.  All other values stay as they are."""
    rows = offers.select(*SNAPSHOT_COLUMNS)
    lacks = F.lit(False)
    for c in TIER_FLAGS:
        lacks = lacks | F.col(c).isNull()
    found = nearest_flags(rows).select("machine_id", "ts", *[F.col(c).alias(f"_{c}") for c in TIER_FLAGS])
    # Only rows with a gap are joined; the others pass by.
    filled = rows.where(lacks).join(found, ["machine_id", "ts"], "left").withColumns(
        {c: F.coalesce(c, f"_{c}", F.lit(0)) for c in TIER_FLAGS})
    whole = rows.where(~lacks).unionByName(filled.select(*SNAPSHOT_COLUMNS))
    return whole.withColumn("availability_state", F.coalesce("availability_state", state_from_flags())).distinct()
