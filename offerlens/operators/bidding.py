"""What bidders and market watchers ask for: a guide per market segment, the market
cube, rental revenue, waiting times until a rental, and machines that left."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import count_when, gpu_count, host_tier, occupancy, price_per_gpu
from offerlens.operators import clearing
from offerlens.operators.intervals import DEFAULT_POLL_SEC, add_seconds, poll_intervals
from offerlens.operators.least_squares import fit_least_squares
from offerlens.operators.lifecycle import state_spells
from offerlens.operators.quantiles import QuantileFrame, join_on_keys
from offerlens.operators.snapshots import latest_snapshot, newest_ts

GUIDE_HOURS = 168
AWAY_HOURS = 336
PRICE_ATTRIBUTES = ("gpu_name", "num_gpus", "gpu_frac", "geolocation", "type")
CUBE_DIMENSIONS = ("gpu_name", "geolocation", "type", "tier")


def bid_guide(offers: DataFrame, tier: str | None = None, gpu_name: str | None = None,
              num_gpus: int | None = None, since=None) -> DataFrame:
    """Supply, lowest price, occupancy and clearing prices per host tier and segment.

    Covers the rows from ``since``, by default the last week before the newest poll; tier
    'all' takes every row.  Clearing events need both rows in the tier, a price and a
    known machine.  With ``tier``, ``gpu_name`` or ``num_gpus`` only these rows of the
    guide are computed."""
    now = newest_ts(offers)
    rows = clearing.segment_rows(offers, add_seconds(now, -GUIDE_HOURS * 3600) if since is None else since,
                                 gpu_name, num_gpus)
    tiered = rows.withColumn("tier", F.explode(F.array_compact(F.array(F.lit("all"), host_tier()))))
    if tier is not None:
        tiered = tiered.where(F.col("tier") == F.lit(tier))
    keys = ["tier", *clearing.SEGMENT]
    state = F.col("availability_state")
    open_now = (state == "available") & (F.col("ts") == now)
    supply = tiered.groupBy(*keys).agg(
        count_when(open_now).alias("available_now"),
        F.min(F.when(open_now, price_per_gpu())).alias("lowest_price_now"),
        occupancy(count_when(state == "rented"), count_when(state == "available")).alias("occupancy"))
    known = tiered.where("machine_id != 0")
    events = clearing.weighted_events(clearing.paired_polls(rows), clearing.available_side(known, ["tier"]),
                                      clearing.rented_side(known, ["tier"]), ["tier"])
    prices = QuantileFrame(events, keys, F.col("price_per_gpu"), weight=F.col("n"))
    cleared = prices.frame.groupBy(*keys).agg(prices.count().alias("clearings"),
                                              prices.quantile(0.5).alias("median_clearing_price"))
    return join_on_keys(supply, cleared, keys, "left").fillna(0, subset=["clearings"])


def market_cube(offers: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS,
                rented_quantiles: Mapping[str, float] | None = None,
                available_quantiles: Mapping[str, float] | None = None) -> DataFrame:
    """Utilization and per-GPU prices for every subset of ``dimensions``.

    ``grouped_by`` names the subset's columns ('' for the grand total); the others are
    NULL.  Column ``tier`` is the host tier.  The quantile arguments map column names to
    shares.  Rows are first counted per combination, state and price; only these counts
    are repeated for the subsets."""
    rented_quantiles = rented_quantiles or {"median_price_rented": 0.5}
    available_quantiles = available_quantiles or {
        "p10_price_available": 0.1, "median_price_available": 0.5, "p90_price_available": 0.9}
    state = F.when(F.col("availability_state").isin("rented", "available"), F.col("availability_state")).otherwise("other")
    price = F.when(F.col("num_gpus") > 0, price_per_gpu())
    counted = (offers.withColumn("tier", host_tier())
               .groupBy(*dimensions, state.alias("_state"), price.alias("_price")).agg(F.count(F.lit(1)).alias("_n")))
    subsets = [s for n in range(len(dimensions) + 1) for s in combinations(dimensions, n)]
    cells = F.array(*[F.struct(F.lit(",".join(s)).alias("grouped_by"), *[
        (F.col(d) if d in s else F.lit(None).cast("string")).alias(d) for d in dimensions]) for s in subsets])
    keys = ["grouped_by", *dimensions]
    prices = QuantileFrame(counted.select("_state", "_price", "_n", F.inline(cells)), keys, F.col("_price"),
                           slice_col=F.col("_state"), weight=F.col("_n"))
    rented, available = prices.rows("rented"), prices.rows("available")
    return prices.frame.groupBy(*keys).agg(
        rented.alias("rented_offers"), available.alias("available_offers"),
        occupancy(rented, available).alias("utilization"),
        *[prices.quantile(q, "rented").alias(name) for name, q in rented_quantiles.items()],
        *[prices.quantile(q, "available").alias(name) for name, q in available_quantiles.items()])


def rental_revenue_daily(offers: DataFrame, poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """Rented GPU hours and their price per UTC date and model.

    An offer's last row in a poll holds until its next poll; rented time is split at
    midnight.  A row without a state is rented if its ``rented`` flag says so.  Id 0,
    which mixes unrelated offers, and rented rows without a price are left out."""
    rows = poll_intervals(offers.where("offer_id != 0"), [
        "gpu_name", "num_gpus", "gpu_frac", "dph_total_usd", "availability_state", "rented"], poll_sec)
    is_rented = F.coalesce(F.col("availability_state") == "rented", F.col("rented") == 1)
    end_ts = F.timestamp_add("SECOND", F.col("seconds"), F.col("ts"))
    last_date = F.to_date(F.timestamp_add("SECOND", F.col("seconds") - 1, F.col("ts")))
    parts = (rows.where(is_rented & F.col("dph_total_usd").isNotNull()).withColumn("end_ts", end_ts)
             .withColumn("date", F.explode(F.sequence(F.to_date("ts"), last_date))))
    part_end = F.least("end_ts", F.date_add("date", 1).cast("timestamp"))
    part_start = F.greatest("ts", F.col("date").cast("timestamp"))
    hours = (F.unix_seconds(part_end) - F.unix_seconds(part_start)) / F.lit(3600.0)
    return (parts.groupBy("date", "gpu_name")
            .agg(F.count_distinct("offer_id").alias("offers"), F.sum(hours * gpu_count()).alias("gpu_hours"),
                 F.sum(hours * F.col("dph_total_usd")).alias("revenue_usd"))
            .withColumn("usd_per_gpu_hour", F.try_divide("revenue_usd", "gpu_hours")))


def time_to_rent_curve(offers: DataFrame) -> DataFrame:
    """Share of available offers still waiting for a rental after each time, per model
    (Kaplan and Meier).

    A wait is a run of an offer's polls in state 'available'.  It ends in a rental if the
    offer's next poll is 'rented', else it is cut off at its last poll.  Waits whose start
    was not seen are left out: those at the table's first poll or after a NULL state."""
    waits = state_spells(offers).where(
        (F.col("availability_state") == "available") & ~F.col("after_null")
        & (F.col("start_ts") > offers.select(F.min("ts")).scalar()))
    is_rental = F.coalesce(F.col("next_state") == "rented", F.lit(False))
    until = F.when(is_rental, F.col("end_ts")).otherwise(F.col("last_ts"))
    lengths = (waits.select("gpu_name", (F.unix_seconds(until) - F.unix_seconds("start_ts")).alias("seconds"),
                            is_rental.alias("_rental"))
               .groupBy("gpu_name", "seconds").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_rental").alias("rented")))
    # Windows hold one row per model and distinct length, of which polls allow a limited number.
    longer = Window.partitionBy("gpu_name").orderBy(F.desc("seconds"))
    shorter = Window.partitionBy("gpu_name").orderBy("seconds")
    return (lengths.withColumn("waiting", F.sum("_n").over(longer)).where("rented > 0")
            .withColumn("share_waiting", F.product(1 - F.col("rented") / F.col("waiting")).over(shorter))
            .select("gpu_name", "seconds", "waiting", "rented", "share_waiting"))


def host_churn(history: DataFrame, away_hours: int = AWAY_HOURS) -> DataFrame:
    """Machines that left for good, per date of their last poll and model.

    A machine has left if its last poll lies at least ``away_hours`` before the newest
    one of the table.  Its samples of all dates count.  If it was last seen under
    several models it counts under each.  Machine id 0 never leaves."""
    state = F.col("availability_state")
    polls = (history.where("machine_id != 0").groupBy("machine_id", "ts", "gpu_name")
             .agg(count_when(state == "rented").alias("_rented"), count_when(state == "available").alias("_available")))
    machine = Window.partitionBy("machine_id")
    last = polls.select("gpu_name", "ts", F.max("ts").over(machine).alias("_last"),
                        F.sum("_rented").over(machine).alias("_rented"),
                        F.sum("_available").over(machine).alias("_available"))
    gone = last.where((F.col("ts") == F.col("_last"))
                      & (F.col("ts") <= add_seconds(newest_ts(history), -away_hours * 3600)))
    return (gone.groupBy(F.to_date("ts").alias("date"), "gpu_name")
            .agg(F.count(F.lit(1)).alias("machines_left"), F.sum("_rented").alias("rented_samples"),
                 F.sum("_available").alias("available_samples"))
            .withColumn("occupancy_before", occupancy(F.col("rented_samples"), F.col("available_samples"))))


def fair_price_check(offers: DataFrame, attributes: Sequence[str] = PRICE_ATTRIBUTES) -> DataFrame:
    """Price of every offer available now against the price expected from its attributes.

    The logarithm of the per-GPU price is fitted by least squares, over all available rows
    of the table with a price, GPUs and a reliability score, on the score and on one weight per value of
    each of ``attributes`` (exact, NULL a value).  ``price_ratio`` is below 1 for an offer that
    is cheap for what it is.  Prices and scores that are not finite take no part.
    """
    infinity = F.lit(float("inf"))
    qualifies = ((F.col("availability_state") == "available") & (F.col("num_gpus") > 0) & (F.col("dph_total_usd") > 0)
                 & (F.col("dph_total_usd") < infinity) & (F.abs("reliability2") < infinity))
    fit = fit_least_squares(offers.where(qualifies), F.log(price_per_gpu()), ["reliability2"], attributes)
    now = latest_snapshot(offers).where(qualifies)
    fitted = now.withColumn("_fitted", F.lit(None).cast("double")) if fit is None else fit.predict(now, "_fitted")
    return fitted.select("row_id", "offer_id", price_per_gpu().alias("price_per_gpu"), F.exp("_fitted").alias("expected_price"),
                         (price_per_gpu() / F.exp("_fitted")).alias("price_ratio"))
