"""Price reports: the daily rollup, price distributions and the supply
ladder at the newest snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import gpu_bucket, percent, price_per_gpu, type_or_any
from offerlens.operators.quantiles import QuantileFrame
from offerlens.operators.snapshots import available_priced, latest_snapshot

ROLLUP_KEYS = ["date", "gpu_name", "geolocation", "type"]
ROLLUP_COLUMNS = ROLLUP_KEYS + [
    "rented_offers", "available_offers", "utilization_pct", "median_price_rented",
    "median_price_avail", "p10_price_avail", "p90_price_avail"]


def rollup_input(offers: DataFrame) -> DataFrame:
    """Rows keyed for the daily rollup: UTC date, model, location, type
    ('any' for NULL)."""
    return offers.select(F.to_date("ts").alias("date"), "gpu_name", "geolocation",
                         type_or_any().alias("type"), "rented", "dph_total_usd")


def daily_rollup(offers: DataFrame) -> DataFrame:
    """Per UTC date, model, location and type: rented and available sample
    counts, utilization (rented / all rows, 2 decimals), median prices of
    rented and available rows, and p10/p90 of available prices (exact,
    continuous, unrounded).

    One value-frequency table carries both the counts and the quantiles, so
    the job is two small shuffles after the partial aggregate and no join.
    """
    return rollup_from_counts(rollup_input(offers))


def rollup_from_counts(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """The daily rollup of rollup-keyed rows, each counting ``weight`` times
    (once without a weight column).  Counted rows from several sources
    merge by summing, which is how a stream keeps the rollup current."""
    w = None if weight is None else F.col(weight)
    qf = QuantileFrame(rows, ROLLUP_KEYS, F.col("dph_total_usd"), slice_col=F.col("rented"), weight=w)
    rented = qf.rows(1)
    return qf.frame.groupBy(*ROLLUP_KEYS).agg(
        rented.alias("rented_offers"),
        qf.rows(0).alias("available_offers"),
        percent(rented, qf.rows(), 2).alias("utilization_pct"),
        qf.quantile(0.5, 1).alias("median_price_rented"),
        qf.quantile(0.5, 0).alias("median_price_avail"),
        qf.quantile(0.1, 0).alias("p10_price_avail"),
        qf.quantile(0.9, 0).alias("p90_price_avail"))


QUANTILES = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}


def price_distribution(offers: DataFrame, by: Sequence[str] = ("gpu_name",),
                       quantiles: Mapping[str, float] = QUANTILES) -> DataFrame:
    """Count, mean and exact ``quantiles`` (column name to share) of per-GPU prices per
    group and side (rented against available)."""
    rented = F.col("rented")
    side = F.when(rented == 1, F.lit("rented")).otherwise(F.lit("available"))
    priced = (offers.where(F.col("dph_total_usd").isNotNull() & (F.col("num_gpus") > 0) & rented.isin(0, 1))
              .withColumn("side", side))
    qf = QuantileFrame(priced, [*by, "side"], price_per_gpu())
    return qf.frame.groupBy(*by, "side").agg(
        qf.count().alias("prices"), qf.mean().alias("mean"),
        *[qf.quantile(q).alias(name) for name, q in quantiles.items()])


def price_quantiles(offers: DataFrame) -> DataFrame:
    """Count and exact p10/median/p90 of per-GPU prices per model and side."""
    return price_distribution(offers, quantiles={"p10": 0.1, "median": 0.5, "p90": 0.9}).drop("mean")


def ordered_prefix(rows: DataFrame, partition: list[str], order_col: str, tiebreak: str,
                   measure: Column, chunk_rows: int = 1 << 20) -> DataFrame:
    """Adds ``_rank`` (1, 2, ... in ``(order_col, tiebreak)`` order within
    ``partition``) and ``_cumulative`` (running sum of ``measure``).

    Computed in two levels so no window partition grows with data volume:
    rows are grouped by ``(partition, order value, tiebreak div chunk_rows)``;
    a window over those groups (bounded by distinct order values x chunks)
    gives the counts and sums before each group, and a window inside each
    group (bounded by ``chunk_rows``) gives the local rank and running sum.
    """
    chunk = F.floor(F.col(tiebreak) / F.lit(int(chunk_rows)))
    keyed = rows.withColumn("_m", measure).withColumn("_chunk", chunk)
    group_keys = [*partition, order_col, "_chunk"]
    inside = Window.partitionBy(*group_keys).orderBy(tiebreak)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (keyed.withColumn("_local_rank", F.row_number().over(inside))
             .withColumn("_local_cum", F.sum("_m").over(running)))
    groups = keyed.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("_gn"), F.sum("_m").alias("_gm"))
    before = (Window.partitionBy(*partition).orderBy(order_col, "_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.select(*group_keys,
                           F.coalesce(F.sum("_gn").over(before), F.lit(0)).alias("_n_before"),
                           F.coalesce(F.sum("_gm").over(before), F.lit(0.0)).alias("_m_before"))
    joined = local.join(groups, on=group_keys, how="inner")
    return (joined
            .withColumn("_rank", (F.col("_n_before") + F.col("_local_rank")).cast("int"))
            .withColumn("_cumulative", F.col("_m_before") + F.col("_local_cum"))
            .drop("_m", "_chunk", "_local_rank", "_local_cum", "_n_before", "_m_before"))


def market_depth(offers: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Available supply ladder per segment (model, GPU count) at the newest
    snapshot: rows by rising per-GPU price (then row_id) with their rank and
    the cumulative GPUs offered up to and including them."""
    rows = available_priced(latest_snapshot(offers))
    ranked = ordered_prefix(rows, ["gpu_name", "num_gpus"], "price_per_gpu", "row_id",
                            F.col("gpus"), chunk_rows)
    return ranked.select("gpu_name", "num_gpus", "row_id", "price_per_gpu",
                         F.col("_rank").alias("depth_rank"),
                         F.col("_cumulative").alias("cumulative_gpus"))


def cheapest_available(offers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cheapest available offers per model at the newest snapshot
    by per-GPU price, then row_id.  The rank filter lets Spark keep only
    ``n`` rows per model in each task before the shuffle."""
    rows = available_priced(latest_snapshot(offers))
    w = Window.partitionBy("gpu_name").orderBy("price_per_gpu", "row_id")
    return (rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(int(n)))
            .select("gpu_name", "rank", "row_id", "offer_id", "machine_id", "num_gpus",
                    "price_per_gpu", "geolocation"))


def price_index_daily(offers: DataFrame) -> DataFrame:
    """A daily price index: per UTC date, model and machine-size bucket, the
    number of priced samples and the exact median per-GPU price over all
    flagged rows, over available rows (``rented = 0``) and over rented rows
    (``rented = 1``).  Rows need a price and a positive GPU count."""
    rented = F.col("rented")
    rows = (offers.where(F.col("dph_total_usd").isNotNull() & (F.col("num_gpus") > 0)
                         & rented.isin(0, 1))
            .select(F.to_date("ts").alias("date"), "gpu_name", gpu_bucket().alias("gpus"),
                    "rented", price_per_gpu().alias("price_per_gpu")))
    keys = ["date", "gpu_name", "gpus"]
    qf = QuantileFrame(rows, keys, F.col("price_per_gpu"), slice_col=rented)
    return qf.frame.groupBy(*keys).agg(
        qf.count().alias("samples"),
        qf.count(0).alias("available_samples"),
        qf.count(1).alias("rented_samples"),
        qf.quantile(0.5, 0).alias("median_available_price_per_gpu"),
        qf.quantile(0.5, 1).alias("median_rented_price_per_gpu"))
