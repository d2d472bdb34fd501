"""Utilization measures.  Four meanings are kept apart by name:

* assumed: ``rentable = 0`` over all rows (see :mod:`offerlens.operators.latest`);
* API flag: ``rented = 1`` over all rows (latest reports, occupancy);
* offer count: ``rented = 1`` over rows with ``rented`` in (0, 1)
  (:func:`flag_utilization` and the band and weighted variants);
* state: state 'rented' over states 'rented' + 'available'
  (:func:`state_occupancy` and the history, hourly, rolling and tier views).

Counts are samples (rows), proportional to time, not distinct offers.  All
are single grouped aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import (
    band_label, count_when, gpu_count, host_tier, occupancy, percent, price_per_gpu,
    tier_predicate,
)
from offerlens.functions.numeric import exact_sum_parts, mean_of_parts
from offerlens.operators.snapshots import time_window



def _state_counts() -> list[Column]:
    state = F.col("availability_state")
    return [count_when(state == "rented").alias("rented_count"),
            count_when(state == "available").alias("available_count")]


def _with_occupancy(df: DataFrame) -> DataFrame:
    return df.withColumn("occupancy", occupancy(F.col("rented_count"), F.col("available_count")))


def state_occupancy(offers: DataFrame, by: Sequence[str | Column] = ("gpu_name", "num_gpus")) -> DataFrame:
    """Rented over rented + available states per group (unrounded)."""
    return _with_occupancy(offers.groupBy(*by).agg(*_state_counts()))


def flag_utilization(offers: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Offer-count utilization from the ``rented`` flag per group; rows with
    NULL ``rented`` are left out.  ``utilization_pct`` has 2 decimals."""
    rented = F.col("rented")
    flagged = offers.where(rented.isin(0, 1))
    return (flagged.groupBy(*by)
            .agg(count_when(rented == 1).alias("rented_offers"),
                 count_when(rented == 0).alias("available_offers"))
            .withColumn("utilization_pct",
                        percent(F.col("rented_offers"),
                                F.col("rented_offers") + F.col("available_offers"), 2)))


def gpu_weighted_utilization(offers: DataFrame, by: Sequence[str] = ("gpu_name",)) -> DataFrame:
    """Flag utilization with each row weighted by ``num_gpus x gpu_frac``."""
    rented = F.col("rented")
    weight = gpu_count()
    return (offers.where(rented.isin(0, 1))
            .groupBy(*by)
            .agg(F.coalesce(F.sum(F.when(rented == 1, weight)), F.lit(0.0)).alias("rented_gpus"),
                 F.coalesce(F.sum(weight), F.lit(0.0)).alias("offered_gpus"))
            .withColumn("gpu_utilization_pct",
                        percent(F.col("rented_gpus"), F.col("offered_gpus"), 2)))


# Default band edges: GPU memory in GB, per-GPU hourly price in dollars.
VRAM_EDGES = (0, 24, 48, 96, 192)
PRICE_EDGES = (0, 0.25, 0.5, 1, 2)


def band_utilization(offers: DataFrame, value: Column, edges: Sequence[float],
                     by: Sequence[str] = ()) -> DataFrame:
    """Flag utilization per ``by`` and band of ``value`` for the caller's
    ascending ``edges`` ('[lo,hi)' labels, '[last,inf)' on top, 'unknown'
    for NULL or below the first edge)."""
    banded = offers.withColumn("band", band_label(value, list(edges)))
    return flag_utilization(banded, [*by, "band"])


def vram_band_utilization(offers: DataFrame, edges: Sequence[float] = VRAM_EDGES) -> DataFrame:
    """Flag utilization per band of ``gpu_total_ram_gb`` (caller's edges)."""
    return band_utilization(offers, F.col("gpu_total_ram_gb"), edges)


def price_band_utilization(offers: DataFrame, edges: Sequence[float] = PRICE_EDGES) -> DataFrame:
    """Flag utilization per model and band of per-GPU price; a missing price
    or a GPU count of 0 or below gives 'unknown'."""
    return band_utilization(offers, F.when(F.col("num_gpus") > 0, price_per_gpu()), edges, ["gpu_name"])


# Default band edges of the host reliability score.
RELIABILITY_EDGES = (0, 0.8, 0.9, 0.95, 0.99)


def reliability_band_utilization(offers: DataFrame,
                                 edges: Sequence[float] = RELIABILITY_EDGES) -> DataFrame:
    """Flag utilization per model and band of the host reliability score
    (``reliability2``): do renters favour reliable hosts?"""
    return band_utilization(offers, F.col("reliability2"), edges, ["gpu_name"])


def tier_utilization(offers: DataFrame) -> DataFrame:
    """State occupancy per host tier and model; rows without a tier are
    left out."""
    tiered = offers.withColumn("tier", host_tier()).where(F.col("tier").isNotNull())
    return state_occupancy(tiered, ["tier", "gpu_name"])


def _one_model(offers: DataFrame, gpu_name: str, since, until, tier: str) -> DataFrame:
    return (time_window(offers, since, until)
            .where((F.col("gpu_name") == F.lit(gpu_name)) & tier_predicate(tier)))


def utilization_history(offers: DataFrame, gpu_name: str, since=None, until=None,
                        tier: str = "all") -> DataFrame:
    """State occupancy of one model at every poll time in range."""
    rows = _one_model(offers, gpu_name, since, until, tier)
    return _with_occupancy(rows.groupBy("ts").agg(*_state_counts()))


def hourly_utilization(offers: DataFrame, gpu_name: str, since=None, until=None,
                       tier: str = "all") -> DataFrame:
    """State occupancy of one model per UTC hour, pooling the counts of all
    polls in the hour, with the number of polls."""
    rows = _one_model(offers, gpu_name, since, until, tier)
    return _with_occupancy(
        rows.groupBy(F.date_trunc("hour", F.col("ts")).alias("hour"))
        .agg(F.count_distinct("ts").alias("snapshots"), *_state_counts()))


def rolling_utilization(offers: DataFrame, seconds: int = 3600,
                        by: Sequence[str] = ("gpu_name",)) -> DataFrame:
    """Trailing state occupancy and mean price per group at each of its poll
    times, over rows with ts in [ts - seconds, ts].

    Groups with a NULL key are left out.  Rows are first summed per (group, ts); the range window then runs over
    one row per poll time of each group, so a dominant one does not put
    its raw rows into one partition."""
    state = F.col("availability_state")
    exact, extreme, priced = exact_sum_parts("dph_total_usd")
    per_poll = (offers.dropna(subset=list(by))
                .groupBy(*by, "ts")
                .agg(count_when(state == "rented").alias("_r"),
                     count_when(state == "available").alias("_a"),
                     exact.alias("_exact"), extreme.alias("_extreme"), priced.alias("_priced")))
    w = (Window.partitionBy(*by).orderBy(F.unix_seconds(F.col("ts")))
         .rangeBetween(-int(seconds), 0))
    rolled = per_poll.select(
        *by, "ts",
        F.sum("_r").over(w).cast("long").alias("rented_count"),
        F.sum("_a").over(w).cast("long").alias("available_count"),
        mean_of_parts(*[F.sum(c).over(w) for c in ("_exact", "_extreme", "_priced")]).alias("mean_price"))
    return _with_occupancy(rolled).select(*by, "ts", "rented_count", "available_count", "occupancy", "mean_price")


def segment_supply_history(offers: DataFrame) -> DataFrame:
    """GPUs offered, available and rented per model at every poll time."""
    state = F.col("availability_state")
    g = gpu_count()
    return (offers.groupBy("ts", "gpu_name")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.coalesce(F.sum(g), F.lit(0.0)).alias("gpus_offered"),
                 F.coalesce(F.sum(F.when(state == "available", g)), F.lit(0.0)).alias("gpus_available"),
                 F.coalesce(F.sum(F.when(state == "rented", g)), F.lit(0.0)).alias("gpus_rented")))
