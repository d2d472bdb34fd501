"""Per-offer histories: lifetimes, rental sessions, state changes, price
changes and time to rent.

Hot keys: ``offer_id = 0`` mixes all unparsable ids.  Per-offer windows only
run over one row per ``(offer_id, ts)`` (bounded by the number of polls), and
row-level order within a poll is resolved in blocks of ``row_id``, so no
single window partition grows with data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.intervals import DEFAULT_BLOCK_ROWS, DEFAULT_POLL_SEC, add_seconds
from offerlens.operators.quantiles import QuantileFrame

TASK_ROWS = 500_000  # Rows whose order a task keeps in memory.


def _hours_between(start: Column, end: Column) -> Column:
    return (F.unix_seconds(end) - F.unix_seconds(start)).cast("double") / F.lit(3600.0)


def offer_lifetimes(offers: DataFrame) -> DataFrame:
    """First and last sighting, samples, distinct polls and machines, and
    rented samples per offer."""
    return (offers.groupBy("offer_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("samples"),
                 F.count_distinct("ts").alias("polls"),
                 F.count_distinct("machine_id").alias("machines"),
                 F.count_if(F.coalesce(F.col("rented") == 1, F.lit(False))).alias("rented_samples"))
            .withColumn("listed_hours", _hours_between(F.col("first_ts"), F.col("last_ts"))))


def poll_states(offers: DataFrame, *cols: str) -> DataFrame:
    """One row per ``(offer_id, ts)``: the given columns of the row with the
    largest ``row_id`` at that ts."""
    return (offers.groupBy("offer_id", "ts")
            .agg(F.max_by(F.struct(*cols), F.col("row_id")).alias("_last"))
            .select("offer_id", "ts", *[F.col(f"_last.{c}").alias(c) for c in cols]))


def dealt_by_offer(offers: DataFrame, *cols: str) -> DataFrame:
    """The given columns of all rows but those of offer 0, each offer's in one task.

    The number of tasks rises with the rows of the table, which are counted first.  So a task
    gets about ``TASK_ROWS`` rows at most, whatever the session's number of shuffle partitions."""
    tasks = max(offers.sparkSession.sparkContext.defaultParallelism, -(-offers.count() // TASK_ROWS))
    return offers.where("offer_id != 0").select("offer_id", *cols).repartition(tasks, "offer_id")


def newest_rows(rows: DataFrame, *by: str) -> DataFrame:
    """Of an offer's ``rows`` at one ts the one with the largest ``row_id``.

    Each offer's rows are put in order of time once; windows over ``offer_id``, ``by`` and ``ts`` that
    follow find them so.  Offer 0 mixes unrelated offers and must be left out."""
    order = Window.partitionBy("offer_id", *by).orderBy("ts", "row_id")
    follower = F.lead(F.struct("ts")).over(order)
    return (rows.withColumn("_newest", follower.isNull() | ~follower["ts"].eqNullSafe(F.col("ts")))
            .where("_newest").drop("_newest"))


def rental_sessions(offers: DataFrame, poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """Maximal runs of an offer's consecutive poll times in state 'rented'.

    Each offer is reduced to the state of its last row per ts; any other
    state, NULL included, ends a run.  ``end_ts`` is the offer's next ts
    after the run, or the run's last ts plus one poll."""
    states = poll_states(offers, "availability_state")
    w = Window.partitionBy("offer_id").orderBy("ts")
    rented = F.coalesce(F.col("availability_state") == "rented", F.lit(False))
    marked = (states
              .withColumn("_rented", rented)
              .withColumn("_prev_rented", F.coalesce(F.lag("_rented").over(w), F.lit(False)))
              .withColumn("_next_ts", F.lead("ts").over(w))
              .withColumn("_start", (F.col("_rented") & ~F.col("_prev_rented")).cast("int"))
              .withColumn("_run", F.sum("_start").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    runs = (marked.where(F.col("_rented"))
            .groupBy("offer_id", "_run")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("_last_ts"),
                 F.count(F.lit(1)).alias("samples"),
                 F.max_by("_next_ts", "ts").alias("_next_ts")))
    end_ts = F.coalesce(F.col("_next_ts"), add_seconds(F.col("_last_ts"), poll_sec))
    return runs.select("offer_id", "start_ts", end_ts.alias("end_ts"), "samples",
                       _hours_between(F.col("start_ts"), end_ts).alias("hours"))


def state_transitions(offers: DataFrame) -> DataFrame:
    """Counts of changes of ``availability_state`` between an offer's
    consecutive poll times (its last row per ts), per model of the later
    row.  NULL is a state of its own."""
    states = poll_states(offers, "availability_state", "gpu_name")
    w = Window.partitionBy("offer_id").orderBy("ts")
    paired = (states
              .withColumn("from_state", F.lag("availability_state").over(w))
              .withColumn("_has_prev", F.lag(F.lit(True)).over(w).isNotNull()))
    changed = paired.where(F.col("_has_prev")
                           & ~F.col("from_state").eqNullSafe(F.col("availability_state")))
    return (changed.groupBy("gpu_name", "from_state", F.col("availability_state").alias("to_state"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def price_changes(offers: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every row whose ``dph_total_usd`` differs from the offer's previous
    row (ts, then row_id).  A value against NULL is a change; NULL against
    NULL is not; an offer's first row never is.

    An offer's rows in one poll are gathered in blocks of ``block_rows`` row ids and
    compared inside the block; its first row follows the last one of the offer's
    previous block."""
    block = F.floor(F.col("row_id") / F.lit(int(block_rows))).alias("_block")
    blocks = offers.groupBy("offer_id", "ts", block).agg(
        F.array_sort(F.collect_list(F.struct("row_id", F.col("dph_total_usd").alias("price")))).alias("_rows"))
    before = F.lag(F.element_at("_rows", -1)).over(Window.partitionBy("offer_id").orderBy("ts", "_block"))
    follow = F.concat(F.array("_before"), F.slice("_rows", 1, F.size("_rows") - 1))
    pairs = F.zip_with("_rows", follow, lambda new, old: F.struct(
        new["row_id"].alias("row_id"), old.isNotNull().alias("_follows"),
        old["price"].alias("old_price"), new["price"].alias("new_price")))
    changed = F.filter(pairs, lambda p: p["_follows"] & ~p["old_price"].eqNullSafe(p["new_price"]))
    return (blocks.withColumn("_before", before).select("offer_id", "ts", F.inline(changed))
            .select("row_id", "offer_id", "ts", "old_price", "new_price"))


def first_rent(offers: DataFrame) -> DataFrame:
    """Per offer: earliest ts with ``rented = 0`` (``ts_avail``), earliest ts
    with ``rented = 1`` (``ts_rented``), and the model of the first
    not-rented row (ts, then smallest row_id)."""
    rented = F.col("rented")
    return (offers.where(rented.isin(0, 1))
            .groupBy("offer_id")
            .agg(F.min(F.when(rented == 0, F.col("ts"))).alias("ts_avail"),
                 F.min(F.when(rented == 1, F.col("ts"))).alias("ts_rented"),
                 F.min_by(F.struct("gpu_name"),
                          F.when(rented == 0, F.struct("ts", "row_id"))).alias("_first_avail")))


def time_to_rent(offers: DataFrame, max_hours: float = 48.0) -> DataFrame:
    """Hours from an offer's first not-rented sample to its first rented
    sample, when the latter is later and at most ``max_hours`` after.  An
    offer first seen rented is dropped.  One grouped aggregate per offer
    (partial aggregation absorbs the hot offer id) replaces a self-join."""
    base = first_rent(offers)
    hours = _hours_between(F.col("ts_avail"), F.col("ts_rented"))
    return (base.where((F.col("ts_rented") > F.col("ts_avail")) & (hours <= F.lit(float(max_hours))))
            .select("offer_id", "ts_avail", "ts_rented", hours.alias("hours_to_rent"),
                    F.col("_first_avail.gpu_name").alias("gpu_name")))


def time_to_rent_by_gpu(offers: DataFrame, max_hours: float = 48.0) -> DataFrame:
    """Offers, mean, median and 90th percentile of hours to rent per model."""
    ttr = time_to_rent(offers, max_hours)
    qf = QuantileFrame(ttr, ["gpu_name"], F.col("hours_to_rent"))
    return qf.frame.groupBy("gpu_name").agg(
        qf.count().alias("offers"), qf.mean().alias("mean_hours"),
        qf.quantile(0.5).alias("median_hours"), qf.quantile(0.9).alias("p90_hours"))


def offer_churn_daily(offers: DataFrame) -> DataFrame:
    """New, ended and live offer listings per UTC date, ignoring id 0."""
    known = offers.where(F.col("offer_id") != 0).select("offer_id", "ts")
    spans = known.groupBy("offer_id").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    zero = F.lit(0).cast("long")
    new = spans.select(F.to_date("_first").alias("date"), F.lit(1).cast("long").alias("n"),
                       zero.alias("e"), zero.alias("l"))
    ended = spans.select(F.to_date("_last").alias("date"), zero.alias("n"),
                         F.lit(1).cast("long").alias("e"), zero.alias("l"))
    live = (known.select(F.to_date("ts").alias("date"), "offer_id").distinct()
            .select("date", zero.alias("n"), zero.alias("e"), F.lit(1).cast("long").alias("l")))
    return (new.unionByName(ended).unionByName(live)
            .groupBy("date")
            .agg(F.sum("n").alias("new_offers"), F.sum("e").alias("ended_offers"),
                 F.sum("l").alias("live_offers")))


def active_machines_daily(offers: DataFrame, approximate: bool = False,
                          log2_buckets: int = 14) -> DataFrame:
    """Distinct machines and offers (id 0 excluded) and samples per UTC date
    and model.  ``approximate`` counts with HyperLogLog sketches, which merge
    map-side and keep memory fixed per group; 2^14 buckets err by about 0.8%."""
    def distinct(column: str) -> Column:
        known = F.when(F.col(column) != 0, F.col(column))
        if not approximate:
            return F.count_distinct(known)
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(known, F.lit(int(log2_buckets)))), F.lit(0))

    return (offers.groupBy(F.to_date("ts").alias("date"), "gpu_name")
            .agg(distinct("machine_id").alias("machines"), distinct("offer_id").alias("offers"),
                 F.count(F.lit(1)).alias("samples")))


def state_spells(offers: DataFrame, poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """Maximal runs of an offer's consecutive poll times in one
    availability state (its last row per ts; NULL is a state of its own).
    A spell ends at the offer's next poll time after it (``ended``: the
    state changed) or one poll after its last sample (still running when
    observation stops).  ``gpu_name`` is the model at the spell's start,
    ``after_null`` tells whether the poll before it had a NULL state, and
    ``last_ts`` is its last sample.
    Id 0 stands for ids that did not parse and is left out."""
    states = newest_rows(dealt_by_offer(offers, "ts", "row_id", "availability_state", "gpu_name"))
    w = Window.partitionBy("offer_id").orderBy("ts")
    state = F.col("availability_state")
    marked = (states
              .withColumn("_prev", F.lag(F.struct("ts", "availability_state")).over(w))
              .withColumn("_next", F.lead(F.struct("ts", "availability_state")).over(w))
              .withColumn("_number", F.row_number().over(w)))
    starts = F.col("_prev").isNull() | ~F.col("_prev.availability_state").eqNullSafe(state)
    ends = F.col("_next").isNull() | ~F.col("_next.availability_state").eqNullSafe(state)
    # A poll without a time comes first and starts no spell that others belong to.
    bounds = (marked.withColumn("_start", starts | F.col("_prev.ts").isNull()).withColumn("_end", ends)
              .where((F.col("_start") | F.col("_end")) & (F.col("ts").isNotNull() | F.col("_end"))))
    # A spell's last poll is its first one or the row after it.
    bound = F.struct("ts", "_number", "_next")
    spells = (bounds.withColumn("_last", F.when(F.col("_end"), bound).otherwise(F.lead(bound).over(w)))
              .where("_start"))
    dated = F.col("ts").isNotNull()
    following = F.when(dated, F.col("_last._next"))
    end_ts = F.coalesce(following["ts"], add_seconds(F.col("_last.ts"), poll_sec))
    return spells.select(
        "offer_id", F.when(dated, state).alias("availability_state"), F.when(dated, F.col("gpu_name")).alias("gpu_name"),
        F.col("ts").alias("start_ts"), end_ts.alias("end_ts"),
        (F.col("_last._number") - F.col("_number") + 1).cast("long").alias("samples"),
        _hours_between(F.col("ts"), end_ts).alias("hours"), following.isNotNull().alias("ended"),
        F.col("_last.ts").alias("last_ts"),
        F.when(dated, F.col("_prev").isNotNull() & F.col("_prev.availability_state").isNull()).alias("after_null"),
        following["availability_state"].alias("next_state"))


def state_durations(offers: DataFrame, poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """Per model and availability state: number of spells, how many ended
    in a change, and the mean, median and 90th percentile of spell hours
    (exact, continuous, unrounded)."""
    spells = state_spells(offers, poll_sec)
    keys = ["gpu_name", "availability_state"]
    qf = QuantileFrame(spells, keys, F.col("hours"), flag=F.col("ended"))
    return qf.frame.groupBy(*keys).agg(
        qf.rows().alias("spells"), qf.flagged().alias("ended_spells"), qf.mean().alias("mean_hours"),
        qf.quantile(0.5).alias("median_hours"), qf.quantile(0.9).alias("p90_hours"))


def price_cuts(offers: DataFrame, within_hours: float = 24.0) -> DataFrame:
    """Price cuts of offers that stay available, per model.

    Each offer is reduced to its last row per poll time.  A cut is a poll
    where the offer is 'available' at this and its previous poll and its
    whole-offer price is lower than before.  Per model (of the cut's row):
    ``cuts``, ``offers`` cutting, ``mean_cut_pct`` (100 x drop / old price,
    unrounded) and ``rented_within`` (cuts followed by a 'rented' poll of the
    same offer within ``within_hours``).  Windows run over one row per
    (offer, poll).  Id 0 stands for ids that did not parse and is left out."""
    states = poll_states(offers.where("offer_id != 0"), "availability_state", "dph_total_usd", "gpu_name")
    w = Window.partitionBy("offer_id").orderBy("ts")
    # All later polls, as a growing frame over descending time (evaluated
    # incrementally; an unbounded-following frame would be recomputed per row).
    later = (Window.partitionBy("offer_id").orderBy(F.col("ts").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    state = F.col("availability_state")
    marked = (states
              .withColumn("_prev_state", F.lag(state).over(w))
              .withColumn("_prev_price", F.lag("dph_total_usd").over(w))
              .withColumn("_next_rented", F.min(F.when(state == "rented", F.col("ts"))).over(later)))
    cut = ((state == "available") & (F.col("_prev_state") == "available")
           & (F.col("dph_total_usd") < F.col("_prev_price")))
    cuts = marked.where(F.coalesce(cut, F.lit(False)))
    soon = F.col("_next_rented") <= F.timestamp_add("SECOND", F.lit(int(within_hours * 3600)), F.col("ts"))
    return (cuts.groupBy("gpu_name")
            .agg(F.count(F.lit(1)).alias("cuts"),
                 F.count_distinct("offer_id").alias("offers"),
                 F.avg(F.try_divide((F.col("_prev_price") - F.col("dph_total_usd")) * F.lit(100.0),
                                    F.col("_prev_price"))).alias("mean_cut_pct"),
                 F.count_if(F.coalesce(soon, F.lit(False))).alias("rented_within")))
