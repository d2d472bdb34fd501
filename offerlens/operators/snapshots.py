"""Snapshot selection and row filters over the offer table."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions import gpu_count, host_tier, price_per_gpu, tier_predicate
from offerlens.functions.labels import DEVERIFIED, UNVERIFIED, VERIFIED


PARTITION_DATE = "ts_date"


def newest_ts(offers: DataFrame) -> Column:
    """The table's newest ``ts`` as a scalar subquery (stays lazy; Spark
    evaluates it once and pushes the resulting literal into the scan).  On a
    date-partitioned table only the newest date is read."""
    if PARTITION_DATE in offers.columns:
        offers = offers.where(F.col(PARTITION_DATE) == offers.select(F.max(PARTITION_DATE)).scalar())
    return offers.select(F.max("ts")).scalar()


def latest_snapshot(offers: DataFrame) -> DataFrame:
    """All rows whose ``ts`` equals the newest ``ts`` of the whole table.
    On a date-partitioned table the date predicate prunes partitions."""
    return at_snapshot(offers, newest_ts(offers))


def at_snapshot(offers: DataFrame, ts: Column | str) -> DataFrame:
    """All rows of the snapshot at ``ts``."""
    rows = offers.where(F.col("ts") == _ts(ts))
    if PARTITION_DATE in offers.columns:
        rows = rows.where(F.col(PARTITION_DATE) == F.to_date(_ts(ts)))
    return rows


def time_bounds(offers: DataFrame) -> DataFrame:
    """One row: ``first_ts`` and ``last_ts`` of the table (NULL if empty)."""
    return offers.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def time_window(offers: DataFrame, since: Column | str | None = None,
                until: Column | str | None = None) -> DataFrame:
    """Rows with ``since <= ts <= until``; a missing bound is open.  On a
    table partitioned by ``ts_date`` the matching date bounds are added so
    whole partitions are skipped."""
    cond = F.lit(True)
    dated = PARTITION_DATE in offers.columns
    if since is not None:
        cond = cond & (F.col("ts") >= _ts(since))
        if dated:
            cond = cond & (F.col(PARTITION_DATE) >= F.to_date(_ts(since)))
    if until is not None:
        cond = cond & (F.col("ts") <= _ts(until))
        if dated:
            cond = cond & (F.col(PARTITION_DATE) <= F.to_date(_ts(until)))
    return offers.where(cond)


def _ts(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def name_tokens(names: str | Iterable[str] | None) -> list[str]:
    """Comma-separated model-name tokens, trimmed, blanks dropped, lower-cased."""
    if names is None:
        return []
    parts = names.split(",") if isinstance(names, str) else [p for n in names for p in n.split(",")]
    return [p.strip().lower() for p in parts if p.strip()]


def count_tokens(counts: str | Iterable[int | str] | None) -> list[int]:
    """Integer tokens of a comma-separated list of GPU counts; others ignored."""
    if counts is None:
        return []
    parts = counts.split(",") if isinstance(counts, str) else [str(c) for c in counts]
    return [int(p.strip()) for p in parts if re.fullmatch(r"[+-]?\d+", p.strip())]


def gpu_filter(names: str | Iterable[str] | None = None,
               counts: str | Iterable[int | str] | None = None) -> Column:
    """Predicate for model-name tokens and GPU counts, ANDed.

    A row passes the name test if its lower-cased ``gpu_name`` is LIKE
    ``%token%`` for any token (``%`` and ``_`` inside a token stay wildcards);
    a NULL name fails.  With no integer count token there is no count test.
    """
    cond = F.lit(True)
    tokens = name_tokens(names)
    if tokens:
        name = F.lower(F.col("gpu_name"))
        any_token = F.lit(False)
        for tok in tokens:
            any_token = any_token | name.like(f"%{tok}%")
        cond = cond & F.coalesce(any_token, F.lit(False))
    nums = count_tokens(counts)
    if nums:
        cond = cond & F.coalesce(F.col("num_gpus").isin(nums), F.lit(False))
    return cond


def create_tier_views(offers: DataFrame) -> None:
    """Temporary views ``offers_verified``, ``offers_deverified`` and
    ``offers_unverified`` of the session, for users' own SQL."""
    for tier in (VERIFIED, DEVERIFIED, UNVERIFIED):
        offers.where(tier_predicate(tier)).createOrReplaceTempView(f"offers_{tier}")


def host_tier_split(offers: DataFrame) -> DataFrame:
    """``row_id``, ``offer_id`` and ``tier`` of every row that has a tier."""
    return (offers.select("row_id", "offer_id", host_tier().alias("tier"))
            .where(F.col("tier").isNotNull()))


def whole_gpu(offers: DataFrame) -> DataFrame:
    """Offers of whole GPUs: ``gpu_frac >= 0.999``, NULL counting as 1.0."""
    return offers.where(F.coalesce(F.col("gpu_frac"), F.lit(1.0)) >= F.lit(0.999))


def market_snapshot(offers: DataFrame, gpu_name: str, num_gpus: int,
                    tier: str = "all", ts: Column | str | None = None) -> DataFrame:
    """Per-GPU price and state of every offer of one segment and host tier
    at one snapshot (default: the newest).  Repeated rows are kept."""
    return (at_snapshot(offers, newest_ts(offers) if ts is None else ts)
            .where((F.col("gpu_name") == F.lit(gpu_name))
                   & (F.col("num_gpus") == F.lit(num_gpus)) & tier_predicate(tier))
            .select("row_id", "offer_id", "machine_id",
                    price_per_gpu().alias("price_per_gpu"), "availability_state"))


def available_priced(current: DataFrame) -> DataFrame:
    """Available rows with a price, a positive GPU count and a model name,
    with ``price_per_gpu`` and ``gpus`` (GPUs carried)."""
    return (current
            .where((F.col("availability_state") == "available")
                   & F.col("dph_total_usd").isNotNull()
                   & (F.col("num_gpus") > 0) & F.col("gpu_name").isNotNull())
            .withColumn("price_per_gpu", price_per_gpu())
            .withColumn("gpus", gpu_count()))
