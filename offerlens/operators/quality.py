"""Data-quality views of the offer table: poll counts, outages, duplicate
samples, late writes and column coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import count_when
from offerlens.schema import OFFER_COLUMNS

# Rows per chunk of row ids that one window orders.
DEFAULT_CHUNK_ROWS = 1 << 20
STATES = ("available", "rented", "unavailable")


def poll_counts(offers: DataFrame) -> DataFrame:
    """Rows per availability state, other or NULL states, and in total, for
    every poll time."""
    state = F.col("availability_state")
    return (offers.groupBy("ts")
            .agg(count_when(state == "available").alias("available"),
                 count_when(state == "rented").alias("rented"),
                 count_when(state == "unavailable").alias("unavailable"),
                 count_when(state.isNull() | ~state.isin(*STATES)).alias("other_state"),
                 F.count(F.lit(1)).alias("total")))


def poll_gaps(offers: DataFrame, poll_sec: int = 360, factor: float = 2.0) -> DataFrame:
    """Consecutive distinct poll times more than ``factor`` polls apart.

    The window runs over the distinct poll times only (one row per poll,
    independent of data volume), so a single ordered partition is fine."""
    polls = offers.select("ts").distinct()
    w = Window.orderBy("ts")
    gaps = polls.select(F.lag("ts").over(w).alias("prev_ts"), "ts")
    gap = F.unix_seconds(F.col("ts")) - F.unix_seconds(F.col("prev_ts"))
    return (gaps.withColumn("gap_seconds", gap)
            .where(F.col("gap_seconds") > F.lit(int(poll_sec * factor))))


def duplicate_samples(offers: DataFrame) -> DataFrame:
    """Offers sampled more than once at one ts: row count, distinct non-NULL
    states and exact copies (rows minus distinct contents, ignoring
    row_id, NULL equal to NULL)."""
    content = [c for c in OFFER_COLUMNS if c != "row_id"]
    # Only rows of repeated (offer, poll) keys need the wide all-column
    # grouping; the keys come from a narrow partial aggregate and are few,
    # so the semi-join does not move the other rows.
    repeated = (offers.groupBy("offer_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("offer_id", "ts"))
    candidates = offers.join(repeated, ["offer_id", "ts"], "left_semi")
    distinct_rows = candidates.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy("offer_id", "ts")
            .agg(F.sum("_copies").cast("long").alias("rows"),
                 F.count_distinct("availability_state").alias("states"),
                 F.count(F.lit(1)).alias("_distinct"))
            .where(F.col("rows") > 1)
            .select("offer_id", "ts", "rows", "states",
                    (F.col("rows") - F.col("_distinct")).alias("exact_copies")))


def late_rows(offers: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rows written after a row of a later poll: some smaller ``row_id`` has a
    larger ``ts``.  ``ahead_ts`` is the largest ts among smaller row_ids.

    The running maximum over write order is split into row_id chunks: a
    window inside each chunk (bounded by ``chunk_rows``) plus a prefix maximum
    over the per-chunk maxima (one row per chunk)."""
    rows = offers.select("row_id", "ts").withColumn(
        "_chunk", F.floor(F.col("row_id") / F.lit(int(chunk_rows))))
    before = Window.partitionBy("_chunk").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local_max", F.max("ts").over(before))
    chunk_max = rows.groupBy("_chunk").agg(F.max("ts").alias("_cmax"))
    prior = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("_chunk", F.max("_cmax").over(prior).alias("_prior_max"))
    joined = local.join(prefix, on="_chunk", how="inner")
    ahead = F.greatest(F.col("_local_max"), F.col("_prior_max"))
    return (joined.withColumn("ahead_ts", ahead)
            .where(F.col("ahead_ts") > F.col("ts"))
            .select("row_id", "ts", "ahead_ts"))


def flag_coverage(offers: DataFrame) -> DataFrame:
    """Rows per UTC date and how many lack tier flags, state or rentable."""
    return (offers.groupBy(F.to_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 count_when(F.col("verified").isNull() | F.col("deverified").isNull()).alias("missing_tier"),
                 count_when(F.col("availability_state").isNull()).alias("missing_state"),
                 count_when(F.col("rentable").isNull()).alias("unknown_rentable")))
