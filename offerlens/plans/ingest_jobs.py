"""Ingestion jobs: landed poll responses, market listing dumps and older
text exports become rows of the offer snapshot table.

Writers append to a table partitioned by ``ts_date`` and sorted by model,
GPU count and time inside each file (the segment lookups of the reports
then read few row groups).  Rejected input is kept in a quarantine table
with a reason, never dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.timestamps import parse_iso_ts
from offerlens.operators import envelope, legacy, listing
from offerlens.operators.normalize import clean_state_expr, normalize_offers
from offerlens.operators.rebuild import complete_offers
from offerlens.schema import (
    DUMP_KEY, INGESTED_OFFERS, LISTING_DUMP, POLL_KEY, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS,
)
from offerlens.session import new_run_dir
from offerlens.sources import (
    append_partitioned, offers_in, read_legacy_export, read_listing_dump, read_parquet,
    read_poll_responses, table_path,
)
from offerlens.sources import lookup
from offerlens.sources.tables import STATE_LINES
from offerlens.sources.versions import read_current, replace_table

SEGMENT_SORT = ["gpu_name", "num_gpus", "ts"]

REJECTED_POLLS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("ts", T.StringType()),
    T.StructField("bad_line", T.IntegerType()), T.StructField("reason", T.StringType())])

DUMP_OFFERS = T.StructType(
    [T.StructField("dump_id", T.LongType()), T.StructField("position", T.IntegerType())]
    + SNAPSHOT_FIELDS)


@dataclass
class IngestPaths:
    """Where an ingestion run writes: the offer table and its quarantine."""
    table: str
    quarantine: str


def landed_offers(judged: DataFrame) -> DataFrame:
    """Normalized offers of the accepted polls among judged lines (see
    ``envelope.judged_lines``), keyed by file_name, line and position."""
    accepted = judged.where(F.col("failure").isNull())
    exploded = envelope.explode_offers(accepted, "file_name", "line", "ts", "source_state")
    return normalize_offers(exploded, "offer", "source_state", ts=parse_iso_ts(F.col("ts")),
                            keep=POLL_KEY)


def append_offers(rows: DataFrame, table: str) -> None:
    """Appends offer rows to the table, partitioned by ``ts_date``."""
    append_partitioned(rows.withColumn("ts_date", F.to_date("ts")), table, ["ts_date"],
                       SEGMENT_SORT)


def ingest_landed_polls(responses: DataFrame, paths: IngestPaths) -> None:
    """Validates, normalizes and appends landed polls.

    A poll is all lines of one file; a repeated (file, line) counts once.
    Polls with a bad line go whole to the quarantine (with the first failing
    line and reason); every other poll is appended whole.  Both outputs come from
    the same parsed lines, which are kept until both are written.
    """
    judged = envelope.judged_lines(responses).persist()
    try:
        envelope.failures(judged).write.mode("append").parquet(paths.quarantine)
        append_offers(landed_offers(judged), paths.table)
    finally:
        judged.unpersist()


def read_ingested(spark: SparkSession, table: str, schema: T.StructType = INGESTED_OFFERS) -> DataFrame:
    """The offer table written by the ingestion jobs."""
    return read_parquet(spark, table, schema).select(*schema.fieldNames())


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_poll_responses(spark, table_path(folder, "poll_responses"))


def _accepted_offers(spark: SparkSession, folder: str) -> DataFrame:
    return landed_offers(envelope.judged_lines(_landing(spark, folder)))


def run_ingest_landed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the landed polls of ``folder`` into a new offer table and
    returns the table read back."""
    run = new_run_dir(spark, "ingest-polls")
    paths = IngestPaths(f"{run}/offers", f"{run}/rejected")
    ingest_landed_polls(_landing(spark, folder), paths)
    return read_ingested(spark, paths.table)


def run_rejected_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Landed polls that must be discarded, with the first failing line
    (repeated lines cannot change it, so bodies are not shuffled)."""
    return envelope.rejected_polls(_landing(spark, folder))


def run_unwrap_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every located offer list."""
    return envelope.unwrap_offers(_landing(spark, folder))


def _normalized(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return _accepted_offers(spark, folder).select(*POLL_KEY, *cols)


def run_normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Offer id, machine id and model name of accepted landed offers."""
    return _normalized(spark, folder, "offer_id", "machine_id", "gpu_name")


def run_normalize_counts(spark: SparkSession, folder: str) -> DataFrame:
    """GPU count and fraction of accepted landed offers."""
    return _normalized(spark, folder, "num_gpus", "gpu_frac")


def run_normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly price and reliability of accepted landed offers."""
    return _normalized(spark, folder, "dph_total_usd", "reliability2")


def run_normalize_vram(spark: SparkSession, folder: str) -> DataFrame:
    """GPU memory in GB of accepted landed offers."""
    return _normalized(spark, folder, "gpu_total_ram_gb")


def run_normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Offer type and location of accepted landed offers."""
    return _normalized(spark, folder, "type", "geolocation")


def run_normalize_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Rentable and rented flags and state of accepted landed offers."""
    return _normalized(spark, folder, "rentable", "rented", "availability_state")


def run_normalize_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Host verification flags of accepted landed offers."""
    return _normalized(spark, folder, "verified", "deverified")


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_listing_dump(spark, table_path(folder, "listing_dump"))


def run_tag_market_states(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows tagged available, rented or unavailable."""
    return listing.tag_states(_dump(spark, folder)).select(*DUMP_KEY, "offer_id", "source_state")


def run_search_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows matching the default spec plus model 'RTX 4090'."""
    spec = listing.search_spec({"gpu_name": {"eq": "RTX 4090"}}, include_unverified=True)
    return listing.search_offers(_dump(spark, folder), spec).select(*DUMP_KEY, "offer_id")


def ingest_listing_dumps(dump: DataFrame, table: str) -> None:
    """Appends each listing dump as one snapshot of tagged, normalized offers."""
    append_offers(listing.normalize_listing(dump), table)


def run_ingest_listing_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the listing dumps into a new offer table, read back."""
    table = f"{new_run_dir(spark, 'ingest-dumps')}/offers"
    ingest_listing_dumps(_dump(spark, folder), table)
    return read_ingested(spark, table, DUMP_OFFERS)


def import_legacy_history(export: DataFrame, paths: IngestPaths) -> None:
    """Types an older text export, quarantines rows whose ts does not parse
    and appends the rest (tier and state columns NULL)."""
    good, bad = legacy.import_history(export)
    bad.write.mode("append").parquet(paths.quarantine)
    append_offers(good, paths.table)


def run_import_legacy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Imports the legacy export into a new offer table, read back."""
    run = new_run_dir(spark, "import-legacy")
    paths = IngestPaths(f"{run}/offers", f"{run}/quarantine")
    import_legacy_history(read_legacy_export(spark, table_path(folder, "legacy_export")), paths)
    schema = T.StructType(SNAPSHOT_FIELDS)
    return read_parquet(spark, paths.table, schema).select(*SNAPSHOT_COLUMNS)


@dataclass
class RebuildPaths:
    """Tables that a rebuild replaces: the offers, rejected polls and export rows without a valid time."""
    offers: str
    rejected_polls: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> RebuildPaths:
        return cls(f"{root}/offers", f"{root}/rejected-polls", f"{root}/quarantine")


def rebuild_offer_table(export: DataFrame, offers: DataFrame, responses: DataFrame, paths: RebuildPaths) -> None:
    """Replaces the offer table by the rows of an older text export, of the stored snapshots
    and of the accepted landed polls, completed and without repeats.

    Rejected polls and export rows whose time does not parse are kept with a reason.  Each table is
    replaced as a whole, so a rerun over the same input leaves the same tables."""
    dated, undated = legacy.import_history(export)
    judged = envelope.judged_lines(responses).persist()
    # Kept as typed rows: completing them looks at every row three times.
    landed = landed_offers(judged).select(*SNAPSHOT_COLUMNS).persist()
    try:
        replace_table(undated, paths.quarantine)
        replace_table(envelope.failures(judged), paths.rejected_polls)
        rows = dated.unionByName(offers.select(*SNAPSHOT_COLUMNS)).unionByName(landed)
        replace_table(complete_offers(rows).withColumn("ts_date", F.to_date("ts")), paths.offers, ["ts_date"], SEGMENT_SORT)
    finally:
        landed.unpersist()
        judged.unpersist()


def run_rebuild_offer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds the offer table from all tables of ``folder`` and returns it read back."""
    paths = RebuildPaths.under(new_run_dir(spark, "rebuild-offers"))
    rebuild_offer_table(read_legacy_export(spark, table_path(folder, "legacy_export")), offers_in(spark, folder),
                        _landing(spark, folder), paths)
    return read_current(spark, paths.offers, T.StructType(SNAPSHOT_FIELDS))


def run_offer_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the offer table for lookups and returns it read back."""
    table = f"{new_run_dir(spark, 'offer-lookup')}/offers"
    lookup.write_lookup_table(offers_in(spark, folder), table)
    return lookup.lookup_offers(spark, table)


def combined_states(judged: DataFrame) -> DataFrame:
    """The offers of each accepted poll as one batch, numbered (``seq``, from 0) in the order in which the
    collector writes them: available, rented, unavailable, other states; then by line and position.

    Only a poll's few lines are put in order; an offer's number is its position after
    the lists before its own."""
    state = F.expr(clean_state_expr("source_state"))
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, STATE_LINES)), state), F.lit(0))
    before = (Window.partitionBy("file_name").orderBy(F.when(rank == 0, len(STATE_LINES) + 1).otherwise(rank), "line")
              .rowsBetween(Window.unboundedPreceding, -1))
    lines = (judged.where(F.col("failure").isNull()).withColumn("state", state)
             .withColumn("first_seq", F.coalesce(F.sum(F.size("offer_list")).over(before), F.lit(0))))
    exploded = envelope.explode_offers(lines, "file_name", "line", "ts", "source_state", "state", "first_seq")
    offers = normalize_offers(exploded, "offer", "source_state", ts=parse_iso_ts(F.col("ts")),
                              keep=[*POLL_KEY, "state", "first_seq"], columns=["ts", "offer_id"])
    return offers.select("file_name", (F.col("first_seq") + F.col("position")).cast("int").alias("seq"), "line", "position",
                         "ts", "offer_id", F.col("state").alias("source_state"))


def run_combine_states(spark: SparkSession, folder: str) -> DataFrame:
    """The three responses of every accepted landed poll as one numbered batch."""
    return combined_states(envelope.judged_lines(_landing(spark, folder)))


__all__ = [
    "IngestPaths", "LISTING_DUMP", "append_offers", "import_legacy_history",
    "ingest_landed_polls", "ingest_listing_dumps", "landed_offers", "read_ingested",
]
