"""Explicit schemas of every table the library reads or writes.

Nothing is inferred: readers pass these schemas, so a file that lacks a
column (older history, written before a column existed) reads it as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The offer snapshot fact table: one row per offer per poll.
SNAPSHOT_FIELDS = [
    T.StructField("ts", T.TimestampType()),
    T.StructField("offer_id", T.LongType()),
    T.StructField("machine_id", T.LongType()),
    T.StructField("gpu_name", T.StringType()),
    T.StructField("num_gpus", T.IntegerType()),
    T.StructField("gpu_frac", T.DoubleType()),
    T.StructField("gpu_total_ram_gb", T.DoubleType()),
    T.StructField("dph_total_usd", T.DoubleType()),
    T.StructField("reliability2", T.DoubleType()),
    T.StructField("geolocation", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("rentable", T.IntegerType()),
    T.StructField("rented", T.IntegerType()),
    T.StructField("verified", T.IntegerType()),
    T.StructField("deverified", T.IntegerType()),
    T.StructField("availability_state", T.StringType()),
]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_FIELDS]

# row_id is the write order of a row; it breaks ties between rows of one ts.
OFFERS = T.StructType([T.StructField("row_id", T.LongType())] + SNAPSHOT_FIELDS)
OFFER_COLUMNS = OFFERS.fieldNames()

# Landed poll responses: one line per state request of one poll.
POLL_RESPONSES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.IntegerType()),
    T.StructField("ts", T.StringType()),
    T.StructField("source_state", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Unfiltered market listings, one raw offer object per row.
LISTING_DUMP = T.StructType([
    T.StructField("dump_id", T.LongType()),
    T.StructField("dump_ts", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("offer", T.StringType()),
])

# Older history exported as text: ts is ISO text, tier and state columns absent.
LEGACY_EXPORT = T.StructType(
    [T.StructField("ts", T.StringType())]
    + [f for f in SNAPSHOT_FIELDS
       if f.name not in ("ts", "verified", "deverified", "availability_state")]
)

# Offer rows produced by ingestion carry where they came from.
POLL_KEY = ["file_name", "line", "position"]
DUMP_KEY = ["dump_id", "position"]

INGESTED_OFFERS = T.StructType(
    [T.StructField("file_name", T.StringType()),
     T.StructField("line", T.IntegerType()),
     T.StructField("position", T.IntegerType())]
    + SNAPSHOT_FIELDS
)

# The stored daily rollup, partitioned by date.
ROLLUP = T.StructType([
    T.StructField("gpu_name", T.StringType()),
    T.StructField("geolocation", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("rented_offers", T.LongType()),
    T.StructField("available_offers", T.LongType()),
    T.StructField("utilization_pct", T.DoubleType()),
    T.StructField("median_price_rented", T.DoubleType()),
    T.StructField("median_price_avail", T.DoubleType()),
    T.StructField("p10_price_avail", T.DoubleType()),
    T.StructField("p90_price_avail", T.DoubleType()),
    T.StructField("date", T.DateType()),
])
