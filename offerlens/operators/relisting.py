"""Machines that come back under a new offer id."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_GAP_HOURS = 336


def continued_listings(starts: np.ndarray, ends: np.ndarray, offers: np.ndarray, max_gap: int) -> list[int]:
    """For each listing of one machine, the place of the one that it continues, or -1.

    Listings come in order of start, then offer.  Each continues the listing that ended last before
    its start, at most ``max_gap`` before, and that none continues yet; of several the smallest offer.
    """
    ended = sorted(range(len(ends)), key=lambda i: (ends[i], -offers[i]))
    open_listings, seen, found = [], 0, []
    for start in starts:
        # Later starts see later ends, so the last one added is always the best.
        while seen < len(ended) and ends[ended[seen]] < start:
            open_listings.append(ended[seen])
            seen += 1
        fits = open_listings and start - ends[open_listings[-1]] <= max_gap
        found.append(open_listings.pop() if fits else -1)
    return found


def relisted_offers(offers: DataFrame, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """Listings that continue an earlier listing of their machine, after how long and at what change in price.

    A listing is one offer on one machine, from its first to its last poll; ids of 0 mix
    unrelated rows and are left out.  Only a machine's listings meet in one task, not their rows."""
    max_gap = int(max_gap_hours * 3600)
    price = F.col("dph_total_usd")
    listings = offers.where("offer_id != 0 AND machine_id != 0").groupBy("machine_id", "offer_id").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"),
        F.min_by(price, F.struct("ts", -F.col("row_id"))).alias("first_price"),
        F.max_by(price, F.struct("ts", "row_id")).alias("last_price"))
    machines = listings.groupBy("machine_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "offer_id", "end", "first_price", "last_price"))).alias("all")
    ).where(F.size("all") > 1)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def previous(starts: pd.Series, ends: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([continued_listings(*machine, max_gap) for machine in zip(starts, ends, ids)])

    def seconds(field: str):
        return F.transform(f"all.{field}", F.unix_seconds)
    paired = machines.withColumn("previous", previous(seconds("start"), seconds("end"), F.col("all.offer_id")))
    rows = paired.select("machine_id", "all", F.explode(F.arrays_zip(F.col("all").alias("new"), F.col("previous").alias("at"))).alias("l"))
    rows = rows.where("l.at >= 0").select("machine_id", "l.new", F.get("all", F.col("l.at")).alias("old"))
    gap = F.unix_seconds("new.start") - F.unix_seconds("old.end")
    return rows.select(
        "machine_id", "new.offer_id", F.col("old.offer_id").alias("previous_offer_id"), F.col("old.end").alias("ended_ts"),
        F.col("new.start").alias("relisted_ts"), (gap / 3600).alias("gap_hours"), F.col("old.last_price").alias("old_price"),
        F.col("new.first_price").alias("new_price"),
        (F.try_divide("new.first_price", "old.last_price") - 1).alias("price_change"))
