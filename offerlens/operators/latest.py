"""The latest-snapshot report family.

``latest_report`` is the flagship: supply, utilization and prices per GPU
model and machine size at the newest snapshot, next to the sample-weighted
history of the same segment, ranked by utilization.

Plan shape: the newest ``ts`` is a scalar subquery pushed into the scan; the
current rows and the history are two partial/final hash aggregates; the
history (one row per segment, so bounded by the number of models x 11
buckets) is left-joined on the segment, and AQE turns that join into a
broadcast once it has measured the aggregate.  The rank is computed over the
small joined result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import (
    count_when, exact_mean, gpu_bucket, percent, round_half_up, type_or_any,
    verification_status,
)
from offerlens.operators.snapshots import gpu_filter, latest_snapshot, newest_ts, whole_gpu

SEGMENT = ["gpu_name", "gpus"]

REPORT_COLUMNS = [
    "util_rank", "gpu_name", "gpus", "offers_total", "offers_avail", "offers_util_assumed",
    "offers_util_api", "offers_unflagged", "offers_rentable_unknown", "util_pct_assumed",
    "util_pct_api", "price_avail_avg", "price_util_avg", "ex_price_per_gpu", "verified_offers",
    "deverified_offers", "time_pct_assumed", "time_pct_api", "occupancy_samples",
]



def rank_order() -> list[Column]:
    """Utilization rank keys: assumed-utilized count, its percentage and the
    available count, all descending."""
    return [F.col("offers_util_assumed").desc(), F.col("util_pct_assumed").desc(),
            F.col("offers_avail").desc()]


def with_segment(offers: DataFrame) -> DataFrame:
    """Adds the machine-size bucket ``gpus``."""
    return offers.withColumn("gpus", gpu_bucket())


def snapshot_stats(current: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Counts, shares and mean prices of snapshot rows per segment."""
    rentable, rented = F.col("rentable"), F.col("rented")
    grouped = with_segment(current).groupBy(*keys, *SEGMENT).agg(
        F.count(F.lit(1)).alias("offers_total"),
        count_when(rentable == 1).alias("offers_avail"),
        count_when(rentable == 0).alias("offers_util_assumed"),
        count_when(rented == 1).alias("offers_util_api"),
        count_when((rentable == 0) & (F.coalesce(rented, F.lit(0)) == 0)).alias("offers_unflagged"),
        count_when(rentable.isNull()).alias("offers_rentable_unknown"),
        exact_mean(F.when(rentable == 1, F.col("dph_total_usd"))).alias("_price_avail"),
        exact_mean(F.when(rentable == 0, F.col("dph_total_usd"))).alias("_price_util"),
        F.avg(F.col("num_gpus").cast("double")).alias("_mean_gpus"),
        count_when(F.col("verified") == 1).alias("verified_offers"),
        count_when(F.col("deverified") == 1).alias("deverified_offers"),
    )
    util_pct_assumed = percent(F.col("offers_util_assumed"), F.col("offers_total"), 1)
    price_util = round_half_up(F.col("_price_util"), 3)
    return (grouped
            .withColumn("util_pct_assumed", util_pct_assumed)
            .withColumn("util_pct_api", percent(F.col("offers_util_api"), F.col("offers_total"), 1))
            .withColumn("price_avail_avg", round_half_up(F.col("_price_avail"), 3))
            .withColumn("price_util_avg", price_util)
            .withColumn("ex_price_per_gpu", round_half_up(
                F.try_divide(F.col("price_util_avg") * F.col("util_pct_assumed") / F.lit(100.0),
                             F.col("_mean_gpus")), 4))
            .drop("_price_avail", "_price_util", "_mean_gpus"))


def sample_occupancy(offers: DataFrame) -> DataFrame:
    """Sample-weighted history per model and machine size over all rows:
    ``samples`` and the percentage of rows with ``rentable = 0``
    (``time_pct_assumed``) and with ``rented = 1`` (``time_pct_api``)."""
    return (with_segment(offers).groupBy(*SEGMENT)
            .agg(F.count(F.lit(1)).alias("samples"),
                 count_when(F.col("rentable") == 0).alias("_assumed"),
                 count_when(F.col("rented") == 1).alias("_api"))
            .select(*SEGMENT, "samples",
                    percent(F.col("_assumed"), F.col("samples"), 2).alias("time_pct_assumed"),
                    percent(F.col("_api"), F.col("samples"), 2).alias("time_pct_api")))


def _with_history(stats: DataFrame, offers: DataFrame) -> DataFrame:
    history = (sample_occupancy(offers.where(F.col("gpu_name").isNotNull()))
               .withColumnRenamed("samples", "occupancy_samples"))
    # Plain equi-join: a NULL model name never matches and gets zeros.
    return (stats.join(history, on=SEGMENT, how="left")
            .fillna(0.0, subset=["time_pct_assumed", "time_pct_api"])
            .fillna(0, subset=["occupancy_samples"]))


def latest_report(offers: DataFrame, gpu_names: str | Iterable[str] | None = None,
                  gpu_counts: str | Iterable[int | str] | None = None) -> DataFrame:
    """Flagship report over the newest snapshot, one row per model and size.

    ``gpu_names``/``gpu_counts`` filter the current rows only; the newest
    ``ts`` and the history columns always come from the whole table.
    """
    current = latest_snapshot(offers).where(gpu_filter(gpu_names, gpu_counts))
    report = _with_history(snapshot_stats(current), offers)
    ranked = report.withColumn("util_rank", F.dense_rank().over(Window.orderBy(*rank_order())))
    return ranked.select(*REPORT_COLUMNS).orderBy(*default_order())


def latest_report_by_verification(offers: DataFrame, gpu_names: str | Iterable[str] | None = None,
                                  gpu_counts: str | Iterable[int | str] | None = None) -> DataFrame:
    """The latest report computed separately for verified hosts
    (``verified = 1``) and all others, each ranked on its own; the history
    columns are shared and come from the whole table."""
    current = latest_snapshot(offers).withColumn(
        "verification",
        F.when(F.col("verified") == 1, F.lit("verified")).otherwise(F.lit("other")))
    report = _with_history(snapshot_stats(current, ["verification"]), offers)
    ranked = report.withColumn(
        "util_rank",
        F.dense_rank().over(Window.partitionBy("verification").orderBy(*rank_order())))
    return (ranked.select("verification", *REPORT_COLUMNS)
            .orderBy("verification", *default_order()))


def default_order() -> list[Column]:
    """Rank, then model name (NULL first), then size label as text."""
    return [F.col("util_rank").asc(), F.col("gpu_name").asc_nulls_first(), F.col("gpus").asc()]


def sort_spec(spec: str | None, columns: Sequence[str]) -> list[Column]:
    """Sort keys for a caller's spec: ``+col`` ascending, ``-col`` or ``col``
    descending, NULL smallest.  An unknown or empty spec gives no keys."""
    if not spec:
        return []
    s = spec.strip()
    ascending = s.startswith("+")
    name = s[1:] if s[:1] in "+-" else s
    if name not in columns:
        return []
    return [F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last()]


def sort_report(report: DataFrame, spec: str | None,
                fallback: Sequence[Column] | None = None) -> DataFrame:
    """Orders a report by ``spec`` with ties in the default order, and adds
    ``position`` (1, 2, ...) for that order.  Rows are numbered in one task, so this
    is for reports with one row per model and size, not one per offer."""
    keys = sort_spec(spec, report.columns) + list(fallback or default_order())
    numbered = report.withColumn("position", F.row_number().over(Window.orderBy(*keys)))
    return numbered.select("position", *report.columns).orderBy("position")


def latest_utilization(offers: DataFrame) -> DataFrame:
    """Utilization and mean prices from the ``rented`` flag at the newest
    snapshot per model, offer type ('any' for NULL) and verification status.
    'Available' means ``rented = 0``, unavailable offers included."""
    rented = F.col("rented")
    current = latest_snapshot(offers).select(
        "gpu_name", type_or_any().alias("type"),
        verification_status().alias("verification_status"), "rented", "dph_total_usd")
    return (current.groupBy("gpu_name", "type", "verification_status")
            .agg(count_when(rented == 1).alias("rented_offers"),
                 count_when(rented == 0).alias("available_offers"),
                 F.count(F.lit(1)).alias("_rows"),
                 exact_mean(F.when(rented == 1, F.col("dph_total_usd"))).alias("_pr"),
                 exact_mean(F.when(rented == 0, F.col("dph_total_usd"))).alias("_pa"))
            .select("gpu_name", "type", "verification_status", "rented_offers", "available_offers",
                    percent(F.col("rented_offers"), F.col("_rows"), 1).alias("utilization_pct"),
                    round_half_up(F.col("_pr"), 3).alias("avg_price_rented"),
                    round_half_up(F.col("_pa"), 3).alias("avg_price_available"))
            .orderBy(F.col("verification_status").desc(), F.col("utilization_pct").desc(),
                     F.col("rented_offers").desc()))


def whole_gpu_utilization(offers: DataFrame) -> DataFrame:
    """Share of whole-GPU offers flagged rented at the newest snapshot per model."""
    kept = whole_gpu(latest_snapshot(offers))
    return (kept.groupBy("gpu_name")
            .agg(percent(count_when(F.col("rented") == 1), F.count(F.lit(1)), 1).alias("util_pct"))
            .orderBy(F.col("util_pct").desc()))


__all__ = [
    "REPORT_COLUMNS", "default_order", "latest_report", "latest_report_by_verification",
    "latest_utilization", "newest_ts", "sample_occupancy", "snapshot_stats", "sort_report",
    "sort_spec", "whole_gpu_utilization",
]
