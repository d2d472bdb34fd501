"""Utilization over any span of time from pre-summed counts.

The state counts of each poll are also summed over cells of 4, 16, 64 ... seconds.  Any span
is a few dozen whole cells, small ones at its ends and large ones between, so its counts come
from these instead of from every poll.  Late polls only add to the cells that hold their time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import count_when, occupancy

FANOUT = 4
LEVELS = 14  # The largest cells span more than two years.
COUNTS = ["rented", "available"]


def count_tree(offers: DataFrame) -> DataFrame:
    """Rented and available rows per model, ``level`` and ``cell``; a cell of level n spans 4^n seconds."""
    state = F.col("availability_state")
    polls = offers.groupBy("gpu_name", "ts").agg(*[count_when(state == c).alias(c) for c in COUNTS])
    seconds = F.unix_seconds("ts")
    cells = F.array(*[F.struct(F.lit(n).alias("level"), F.floor(seconds / FANOUT ** n).alias("cell")) for n in range(LEVELS)])
    return (polls.select("gpu_name", *COUNTS, F.inline(cells))
            .groupBy("gpu_name", "level", "cell").agg(*[F.sum(c).alias(c) for c in COUNTS]))


def covering_cells(since: Column, until: Column) -> Column:
    """The fewest cells (array of ``level``, ``cell``) that hold exactly the times from ``since`` to
    ``until``, both included; none if ``until`` is earlier."""
    start, end = F.unix_seconds(since), F.unix_seconds(until) + 1

    def inside(level: int) -> tuple[Column, Column]:
        size = F.lit(float(FANOUT ** level))
        return F.ceil(start / size), F.floor(end / size)

    def cells(level: int, first: Column, stop: Column) -> Column:
        numbers = F.when(first < stop, F.sequence(first, F.greatest(first, stop - 1))).otherwise(F.array().cast("array<bigint>"))
        return F.transform(numbers, lambda cell: F.struct(F.lit(level).alias("level"), cell.alias("cell")))

    parts = []
    for level in range(LEVELS):
        first, stop = inside(level)
        if level + 1 == LEVELS:
            parts.append(cells(level, first, stop))
            continue
        above_first, above_stop = (bound * FANOUT for bound in inside(level + 1))
        # Cells between these bounds are held by larger ones.
        covered = above_first < above_stop
        parts += [cells(level, first, F.when(covered, above_first).otherwise(stop)),
                  cells(level, F.when(covered, above_stop).otherwise(stop), stop)]
    return F.concat(*parts)


def range_utilization(tree: DataFrame, since, until) -> DataFrame:
    """State occupancy per model over all polls from ``since`` to ``until``, both included."""
    spark = tree.sparkSession
    bounds = [F.lit(bound).cast("timestamp") for bound in (since, until)]
    cells = spark.range(1).select(F.inline(covering_cells(*bounds)))
    return (tree.join(F.broadcast(cells), ["level", "cell"])  # At most 6 cells a level.
            .groupBy("gpu_name").agg(*[F.sum(c).alias(c) for c in COUNTS])
            .withColumn("occupancy", occupancy(F.col("rented"), F.col("available"))))


def offer_vs_market(offers: DataFrame) -> DataFrame:
    """Occupancy of each offer against that of its model over exactly the time it was listed.

    The model is that of the offer's first row; its market is every other row of this model (exact text,
    NULL matches NULL) between the offer's first and last poll.  Rows of offer 0 belong to the market
    but make no offer."""
    state = F.col("availability_state")
    named = offers.where("offer_id != 0").groupBy("offer_id", "gpu_name").agg(
        F.min(F.struct("ts", "row_id")).alias("first"), F.max("ts").alias("last_ts"),
        *[count_when(state == c).alias(c) for c in COUNTS])
    own = named.groupBy("offer_id").agg(
        F.min_by(F.struct("gpu_name", *COUNTS), "first").alias("own"), F.min("first.ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), *[F.sum(c).alias(f"{c}_samples") for c in COUNTS])
    # Many offers share a period, so each is looked up once.
    period = ["gpu_name", "first_ts", "last_ts"]
    own = own.select("offer_id", "own.gpu_name", "first_ts", "last_ts", *[f"{c}_samples" for c in COUNTS],
                     *[F.col(f"own.{c}").alias(f"own_{c}") for c in COUNTS])
    asked = own.select(*period).distinct().select(*period, F.inline(covering_cells(F.col("first_ts"), F.col("last_ts"))))
    tree = count_tree(offers).withColumnsRenamed({"gpu_name": "of_name", "level": "of_level", "cell": "of_cell"})
    met = (F.col("level") == F.col("of_level")) & (F.col("cell") == F.col("of_cell")) & F.col("gpu_name").eqNullSafe(F.col("of_name"))
    market = asked.join(tree, met).groupBy(*period).agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumnsRenamed(
        {"gpu_name": "of_name", "first_ts": "of_first", "last_ts": "of_last"})
    same = (F.col("gpu_name").eqNullSafe(F.col("of_name")) & (F.col("first_ts") == F.col("of_first"))
            & (F.col("last_ts") == F.col("of_last")))
    others = {c: F.col(c) - F.col(f"own_{c}") for c in COUNTS}
    return own.join(market, same).select(
        "offer_id", *period, "rented_samples", "available_samples",
        occupancy(F.col("rented_samples"), F.col("available_samples")).alias("occupancy"),
        *[n.alias(f"market_{c}_samples") for c, n in others.items()],
        occupancy(others["rented"], others["available"]).alias("market_occupancy"))
