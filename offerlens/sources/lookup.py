"""The offer table stored for lookups of a market segment, a machine or a time span.

Rows are laid out along a Z-order curve over market and time.  The market side goes by segment, and within a
segment by a hash of the machine.  Files and row groups so hold few segments, few machines and short times:
Parquet's minima and maxima rule out most of them, and Bloom filters tell which hold a machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.operators.snapshots import time_window
from offerlens.schema import OFFERS
from offerlens.sources.sinks import append_partitioned
from offerlens.sources.versions import current_folder, read_current, replace_table

BITS = 8  # Stretches per dimension: 256.
LAYOUT = ["curve", "machine_id", "ts"]
ROW_GROUPS = {"parquet.block.size": str(16 << 20), "parquet.page.row.count.limit": "5000",
              "parquet.bloom.filter.enabled#machine_id": "true"}


def _curve(*stretches: Column) -> Column:
    """Place on the Z-order curve: the bits of all ``stretches`` in turn."""
    place = F.lit(0)
    for bit in range(BITS):
        for nth, stretch in enumerate(stretches):
            one = F.shiftright(stretch, bit).bitwiseAND(F.lit(1))
            place = place + F.shiftleft(one, bit * len(stretches) + nth)
    return place


def along_curve(offers: DataFrame) -> DataFrame:
    """Offer rows with their place on the ``curve``, dealt to tasks in its order.

    Both sides are cut into stretches: the market, in the order of segment names, into about equal numbers of rows,
    so a large segment spreads over many by machine, and the time of the table into equal spans."""
    counts = offers.groupBy("gpu_name", "num_gpus").agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.orderBy("gpu_name", "num_gpus")  # One row per segment.
    before = F.coalesce(F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("_rows").over(Window.partitionBy())
    segments = counts.select(F.col("gpu_name").alias("_name"), F.col("num_gpus").alias("_gpus"),
                             (before / total).alias("_before"), (F.col("_rows") / total).alias("_share"))
    first, last = (offers.select(F.unix_seconds(f("ts"))).scalar() for f in (F.min, F.max))
    time = F.floor((F.unix_seconds("ts") - first) / (last - first + 1) * 2 ** BITS).cast("int")
    same = F.col("gpu_name").eqNullSafe(F.col("_name")) & F.col("num_gpus").eqNullSafe(F.col("_gpus"))
    machine = F.pmod(F.xxhash64("machine_id"), F.lit(1 << 20)) / float(1 << 20)
    market = F.floor((F.col("_before") + F.col("_share") * machine) * 2 ** BITS).cast("int")
    placed = offers.join(segments, same).withColumn("curve", _curve(time, market))
    return placed.select(*offers.columns, "curve").repartitionByRange(*LAYOUT)


def write_lookup_table(offers: DataFrame, table: str) -> None:
    """Stores all rows of ``offers`` as the whole lookup table."""
    replace_table(along_curve(offers), table, sort_cols=LAYOUT, options=ROW_GROUPS)


def add_to_lookup_table(offers: DataFrame, table: str) -> None:
    """Adds the rows of later polls, laid out among themselves."""
    append_partitioned(along_curve(offers), current_folder(offers.sparkSession, table), (), LAYOUT, ROW_GROUPS)


def lookup_offers(spark: SparkSession, table: str, gpu_name: str | None = None, num_gpus: int | None = None,
                  machine_id: int | None = None, since=None, until=None) -> DataFrame:
    """Stored rows of a segment (exact text), a machine or a time span with both ends; all that are given apply."""
    rows = time_window(read_current(spark, table, OFFERS), since, until)
    for column, value in (("gpu_name", gpu_name), ("num_gpus", num_gpus), ("machine_id", machine_id)):
        if value is not None:
            rows = rows.where(F.col(column) == F.lit(value))
    return rows
