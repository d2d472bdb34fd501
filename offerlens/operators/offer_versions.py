"""The history of offers as versions: periods in which state and price stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.intervals import DEFAULT_POLL_SEC, add_seconds
from offerlens.operators.lifecycle import newest_rows

CONTENT = ["availability_state", "dph_total_usd"]


def offer_samples(offers: DataFrame) -> DataFrame:
    """State and price of each offer in each of its rows, with their ``date``.

    Offer 0 mixes unrelated offers.  Of it only the newest time of each date is kept, which
    tells how far the table reaches."""
    known = offers.where("offer_id != 0").select("offer_id", "ts", "row_id", *CONTENT)
    reach = (offers.where("offer_id = 0").groupBy(F.to_date("ts")).agg(F.max("ts").alias("ts"))
             .select(F.lit(0).cast("long").alias("offer_id"), "ts", F.lit(0).cast("long").alias("row_id"),
                     *[F.lit(None).cast(offers.schema[c].dataType).alias(c) for c in CONTENT]))
    return known.unionByName(reach).withColumn("date", F.to_date("ts"))


def newest_samples(samples: DataFrame) -> DataFrame:
    """One sample per offer and time, that of the largest ``row_id``."""
    return newest_rows(samples, "date")


def _numbered_runs(rows: DataFrame, first: str, *by: str) -> DataFrame:
    """Adds ``_run``, which numbers the runs of equal content in the order of ``first`` within ``by``."""
    order = Window.partitionBy(*by).orderBy(first)
    same = F.lag(first).over(order).isNotNull()
    for c in CONTENT:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(so_far))


def daily_versions(samples: DataFrame) -> DataFrame:
    """Runs of equal samples within each ``date``: ``offer_id``, ``valid_from``, ``last_ts``, state, price, ``samples``."""
    order = Window.partitionBy("offer_id", "date").orderBy("ts")
    starts, ends = F.lag("ts").over(order).isNull(), F.lead("ts").over(order).isNull()
    for c in CONTENT:
        starts = starts | ~F.col(c).eqNullSafe(F.lag(c).over(order))
        ends = ends | ~F.col(c).eqNullSafe(F.lead(c).over(order))
    bounds = samples.select("*", starts.alias("_start"), ends.alias("_end"), F.row_number().over(order).alias("_number")).where("_start OR _end")
    # A run's last sample is its first one or the row after it.
    bound = F.struct("ts", "_number")
    return (bounds.withColumn("_last", F.when(F.col("_end"), bound).otherwise(F.lead(bound).over(order))).where("_start")
            .select("offer_id", F.col("ts").alias("valid_from"), F.col("_last.ts").alias("last_ts"), *CONTENT,
                    (F.col("_last._number") - F.col("_number") + 1).cast("long").alias("samples"), "date"))


def joined_versions(daily: DataFrame, poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """Versions across dates from those within dates.

    A version lasts until the offer's next one.  The last one is open (``valid_to`` NULL) if it
    reaches the newest time of the table, else it ends one poll after its last sample."""
    newest = daily.select(F.max("last_ts")).scalar()
    runs = _numbered_runs(daily.where("offer_id != 0"), "valid_from", "offer_id")
    versions = runs.groupBy("offer_id", "_run").agg(
        F.min("valid_from").alias("_from"), F.max("last_ts").alias("_last"),
        *[F.min_by(c, "valid_from").alias(c) for c in CONTENT], F.sum("samples").alias("samples"))
    following = F.lead("_from").over(Window.partitionBy("offer_id").orderBy("_from"))
    valid_to = F.coalesce(following, F.when(F.col("_last") < newest, add_seconds(F.col("_last"), poll_sec)))
    return versions.select("offer_id", F.col("_from").alias("valid_from"), valid_to.alias("valid_to"), *CONTENT, "samples")


def offer_versions(offers: DataFrame, poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """One row per period in which an offer's state and price stayed the same from poll to poll."""
    return joined_versions(daily_versions(newest_samples(offer_samples(offers))), poll_sec)
