"""Jobs over market-wide utilization, prices and clearing events.

Each ``run_*`` function takes a session and the folder holding the tables
and returns a lazy DataFrame; ``*_SQL`` constants state the same results in
plain SQL over views named after the tables (used by the test suite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import clearing, price_bands, pricing, utilization
from offerlens.operators.intervals import default_window
from offerlens.plans.sql_helpers import TIER_SQL, pct_sql
from offerlens.session import new_run_dir
from offerlens.schema import ROLLUP
from offerlens.sources import offers_in, overwrite_partitions, read_offers, read_parquet, table_path


def _occ_sql(rented: str = "rented_count", avail: str = "available_count") -> str:
    return f"CAST({rented} AS DOUBLE) / nullif({rented} + {avail}, 0)"


_STATE_COUNTS = ("count(*) FILTER (WHERE availability_state = 'rented') AS rented_count, "
                 "count(*) FILTER (WHERE availability_state = 'available') AS available_count")

STATE_OCCUPANCY_SQL = f"""
SELECT gpu_name, num_gpus, rented_count, available_count, {_occ_sql()} AS occupancy
FROM (SELECT gpu_name, num_gpus, {_STATE_COUNTS} FROM offer_snapshots GROUP BY ALL)
"""


def _flag_sql(key: str, source: str = "offer_snapshots") -> str:
    return f"""
SELECT {key}, count(*) FILTER (WHERE rented = 1) AS rented_offers, count(*) FILTER (WHERE rented = 0) AS available_offers,
  {pct_sql("count(*) FILTER (WHERE rented = 1)", "count(*)", 2)} AS utilization_pct
FROM {source} WHERE rented IN (0, 1) GROUP BY ALL
"""


OFFER_UTILIZATION_SQL = _flag_sql("gpu_name")
REGION_UTILIZATION_SQL = _flag_sql("geolocation")
TYPE_UTILIZATION_SQL = _flag_sql("type")

GPU_WEIGHTED_UTILIZATION_SQL = f"""
SELECT gpu_name, coalesce(sum(w) FILTER (WHERE rented = 1), 0.0) AS rented_gpus,
  sum(w) AS offered_gpus,
  {pct_sql("coalesce(sum(w) FILTER (WHERE rented = 1), 0.0)", "sum(w)", 2)} AS gpu_utilization_pct
FROM (SELECT *, num_gpus * coalesce(gpu_frac, 1.0) AS w FROM offer_snapshots WHERE rented IN (0, 1))
GROUP BY gpu_name
"""

VRAM_BAND_UTILIZATION_SQL = _flag_sql("band", """(SELECT *, CASE
  WHEN gpu_total_ram_gb IS NULL OR gpu_total_ram_gb < 0 THEN 'unknown'
  WHEN gpu_total_ram_gb < 24 THEN '[0,24)' WHEN gpu_total_ram_gb < 48 THEN '[24,48)'
  WHEN gpu_total_ram_gb < 96 THEN '[48,96)' WHEN gpu_total_ram_gb < 192 THEN '[96,192)'
  ELSE '[192,inf)' END AS band FROM offer_snapshots)""")

PRICE_BAND_UTILIZATION_SQL = _flag_sql("gpu_name, band", """(SELECT *, CASE
  WHEN p IS NULL OR p < 0 THEN 'unknown'
  WHEN p < 0.25 THEN '[0,0.25)' WHEN p < 0.5 THEN '[0.25,0.5)' WHEN p < 1 THEN '[0.5,1)'
  WHEN p < 2 THEN '[1,2)' ELSE '[2,inf)' END AS band
  FROM (SELECT *, CASE WHEN num_gpus > 0 THEN dph_total_usd / num_gpus END AS p FROM offer_snapshots))""")

RELIABILITY_BAND_UTILIZATION_SQL = _flag_sql("gpu_name, band", """(SELECT *, CASE
  WHEN reliability2 IS NULL OR reliability2 < 0 THEN 'unknown'
  WHEN reliability2 < 0.8 THEN '[0,0.8)' WHEN reliability2 < 0.9 THEN '[0.8,0.9)'
  WHEN reliability2 < 0.95 THEN '[0.9,0.95)' WHEN reliability2 < 0.99 THEN '[0.95,0.99)'
  ELSE '[0.99,inf)' END AS band FROM offer_snapshots)""")

TIER_UTILIZATION_SQL = f"""
SELECT tier, gpu_name, rented_count, available_count, {_occ_sql()} AS occupancy
FROM (SELECT {TIER_SQL} AS tier, gpu_name, {_STATE_COUNTS} FROM offer_snapshots GROUP BY ALL)
WHERE tier IS NOT NULL
"""

UTILIZATION_HISTORY_SQL = f"""
SELECT ts, rented_count, available_count, {_occ_sql()} AS occupancy
FROM (SELECT ts, {_STATE_COUNTS} FROM offer_snapshots WHERE gpu_name = 'RTX 4090' GROUP BY ts)
"""

HOURLY_UTILIZATION_SQL = f"""
SELECT hour, snapshots, rented_count, available_count, {_occ_sql()} AS occupancy
FROM (SELECT date_trunc('hour', ts) AS hour, count(DISTINCT ts) AS snapshots, {_STATE_COUNTS}
      FROM offer_snapshots WHERE gpu_name = 'RTX 4090' GROUP BY 1)
"""

ROLLING_UTILIZATION_SQL = f"""
WITH p AS (SELECT DISTINCT gpu_name, ts FROM offer_snapshots WHERE gpu_name IS NOT NULL)
SELECT p.gpu_name, p.ts,
  count(*) FILTER (WHERE o.availability_state = 'rented') AS rented_count,
  count(*) FILTER (WHERE o.availability_state = 'available') AS available_count,
  {_occ_sql("count(*) FILTER (WHERE o.availability_state = 'rented')", "count(*) FILTER (WHERE o.availability_state = 'available')")}
    AS occupancy,
  avg(o.dph_total_usd) AS mean_price
FROM p JOIN offer_snapshots o ON o.gpu_name = p.gpu_name
  AND o.ts BETWEEN p.ts - INTERVAL 3600 SECOND AND p.ts
GROUP BY p.gpu_name, p.ts
"""

SEGMENT_SUPPLY_HISTORY_SQL = """
SELECT ts, gpu_name, count(*) AS offers, sum(g) AS gpus_offered,
  coalesce(sum(g) FILTER (WHERE availability_state = 'available'), 0.0) AS gpus_available,
  coalesce(sum(g) FILTER (WHERE availability_state = 'rented'), 0.0) AS gpus_rented
FROM (SELECT *, num_gpus * coalesce(gpu_frac, 1.0) AS g FROM offer_snapshots) GROUP BY ts, gpu_name
"""

_SIDE_PRICES = """(SELECT gpu_name, CASE WHEN rented = 1 THEN 'rented' ELSE 'available' END AS side,
  dph_total_usd / num_gpus AS p FROM offer_snapshots
  WHERE dph_total_usd IS NOT NULL AND num_gpus > 0 AND rented IN (0, 1))"""

PRICE_DISTRIBUTION_SQL = f"""
SELECT gpu_name, side, count(*) AS prices, avg(p) AS mean,
  quantile_cont(p, 0.1) AS p10, quantile_cont(p, 0.25) AS p25, quantile_cont(p, 0.5) AS median,
  quantile_cont(p, 0.75) AS p75, quantile_cont(p, 0.9) AS p90
FROM {_SIDE_PRICES} GROUP BY ALL
"""

DAILY_ROLLUP_SQL = f"""
SELECT CAST(ts AS DATE) AS date, gpu_name, geolocation, coalesce(type, 'any') AS type,
  count(*) FILTER (WHERE rented = 1) AS rented_offers, count(*) FILTER (WHERE rented = 0) AS available_offers,
  {pct_sql("count(*) FILTER (WHERE rented = 1)", "count(*)", 2)} AS utilization_pct,
  quantile_cont(dph_total_usd, 0.5) FILTER (WHERE rented = 1) AS median_price_rented,
  quantile_cont(dph_total_usd, 0.5) FILTER (WHERE rented = 0) AS median_price_avail,
  quantile_cont(dph_total_usd, 0.1) FILTER (WHERE rented = 0) AS p10_price_avail,
  quantile_cont(dph_total_usd, 0.9) FILTER (WHERE rented = 0) AS p90_price_avail
FROM offer_snapshots GROUP BY ALL
"""

SNAPSHOT_PAIRS_SQL = """
SELECT gpu_name, num_gpus, ts, lag(ts) OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts) AS prev_ts
FROM (SELECT DISTINCT gpu_name, num_gpus, ts FROM offer_snapshots WHERE gpu_name IS NOT NULL)
"""


def _clearing_sql(tier_cond: str = "TRUE") -> str:
    return f"""
WITH pairs AS ({SNAPSHOT_PAIRS_SQL}),
t AS (SELECT * FROM offer_snapshots WHERE gpu_name IS NOT NULL AND ({tier_cond}))
SELECT r.gpu_name, r.num_gpus, r.machine_id, p.prev_ts, r.ts,
  CASE WHEN a.num_gpus <> 0 THEN a.dph_total_usd / a.num_gpus END AS price_per_gpu
FROM t r
JOIN pairs p ON p.gpu_name = r.gpu_name AND p.num_gpus = r.num_gpus AND p.ts = r.ts
JOIN t a ON a.gpu_name = r.gpu_name AND a.num_gpus = r.num_gpus AND a.machine_id = r.machine_id
  AND a.ts = p.prev_ts
WHERE r.availability_state = 'rented' AND a.availability_state = 'available'
"""


CLEARING_PRICES_SQL = _clearing_sql()
CLEARING_PRICES_VERIFIED_SQL = _clearing_sql("verified = 1 AND deverified = 0")

CLEARING_PRICE_DAILY_SQL = f"""
SELECT gpu_name, num_gpus, CAST(ts AS DATE) AS date, count(*) AS events,
  count(price_per_gpu) AS priced, min(price_per_gpu) AS min_price,
  quantile_cont(price_per_gpu, 0.5) AS median_price, max(price_per_gpu) AS max_price,
  avg(price_per_gpu) AS mean_price
FROM ({CLEARING_PRICES_SQL}) GROUP BY ALL
"""

_AVAILABLE_NOW = """(SELECT *, dph_total_usd / num_gpus AS price_per_gpu,
  num_gpus * coalesce(gpu_frac, 1.0) AS g FROM offer_snapshots
  WHERE ts = (SELECT max(ts) FROM offer_snapshots) AND availability_state = 'available'
    AND dph_total_usd IS NOT NULL AND num_gpus > 0 AND gpu_name IS NOT NULL)"""

MARKET_DEPTH_SQL = f"""
SELECT gpu_name, num_gpus, row_id, price_per_gpu,
  CAST(row_number() OVER w AS INTEGER) AS depth_rank,
  sum(g) OVER (w ROWS UNBOUNDED PRECEDING) AS cumulative_gpus
FROM {_AVAILABLE_NOW}
WINDOW w AS (PARTITION BY gpu_name, num_gpus ORDER BY price_per_gpu, row_id)
"""

CHEAPEST_AVAILABLE_SQL = f"""
SELECT gpu_name, rank, row_id, offer_id, machine_id, num_gpus, price_per_gpu, geolocation FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY gpu_name ORDER BY price_per_gpu, row_id) AS INTEGER)
    AS rank FROM {_AVAILABLE_NOW})
WHERE rank <= 5
"""


def _offers(spark: SparkSession, folder: str) -> DataFrame:
    return offers_in(spark, folder)


def run_state_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """State occupancy per model and GPU count over all history."""
    return utilization.state_occupancy(_offers(spark, folder))


def run_offer_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Rented-flag utilization per model."""
    return utilization.flag_utilization(_offers(spark, folder), ["gpu_name"])


def run_region_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Rented-flag utilization per host location (exact text)."""
    return utilization.flag_utilization(_offers(spark, folder), ["geolocation"])


def run_type_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Rented-flag utilization per offer type."""
    return utilization.flag_utilization(_offers(spark, folder), ["type"])


def run_gpu_weighted_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """GPU-weighted rented-flag utilization per model."""
    return utilization.gpu_weighted_utilization(_offers(spark, folder))


def run_vram_band_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization per VRAM band (edges 0, 24, 48, 96, 192 GB)."""
    return utilization.vram_band_utilization(_offers(spark, folder), (0, 24, 48, 96, 192))


def run_price_band_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization per model and per-GPU price band (0, 0.25, 0.5, 1, 2)."""
    return utilization.price_band_utilization(_offers(spark, folder), (0, 0.25, 0.5, 1, 2))


def run_reliability_band_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization per model and host reliability band (0, .8, .9, .95, .99)."""
    return utilization.reliability_band_utilization(_offers(spark, folder))


def run_price_index_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily median per-GPU prices per model and machine size."""
    return pricing.price_index_daily(_offers(spark, folder))


def run_tier_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """State occupancy per host tier and model."""
    return utilization.tier_utilization(_offers(spark, folder))


def run_utilization_history(spark: SparkSession, folder: str) -> DataFrame:
    """RTX 4090 occupancy at every poll between the first and last ts."""
    offers = _offers(spark, folder)
    since, _ = default_window(offers, 0)
    until = offers.select(F.max("ts")).scalar()
    return utilization.utilization_history(offers, "RTX 4090", since, until, "all")


def run_hourly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """RTX 4090 occupancy per UTC hour."""
    return utilization.hourly_utilization(_offers(spark, folder), "RTX 4090")


def run_rolling_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing one-hour occupancy and mean price per model and poll."""
    return utilization.rolling_utilization(_offers(spark, folder), 3600)


def run_segment_supply_history(spark: SparkSession, folder: str) -> DataFrame:
    """GPUs offered, available and rented per model and poll."""
    return utilization.segment_supply_history(_offers(spark, folder))


def run_price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-GPU price distribution per model and side."""
    return pricing.price_distribution(_offers(spark, folder))


def run_approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-GPU price quantiles per model and side; exact, so within any error bound."""
    return pricing.price_quantiles(_offers(spark, folder))


def run_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts, utilization and exact price quantiles."""
    return pricing.daily_rollup(_offers(spark, folder))


def run_approx_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup; its quantiles are exact, so within any error bound."""
    return pricing.daily_rollup(_offers(spark, folder))


def write_daily_rollup(offers: DataFrame, path: str) -> None:
    """Store the daily rollup at ``path``, one partition per date; a rerun
    replaces the dates it computes and keeps all others."""
    overwrite_partitions(pricing.daily_rollup(offers), path, ["date"])


def run_write_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the daily rollup table into a new run folder and returns it read back."""
    out = new_run_dir(spark, "daily-rollup")
    write_daily_rollup(_offers(spark, folder), out)
    return read_parquet(spark, out, ROLLUP).select(*pricing.ROLLUP_COLUMNS)


def write_price_summaries(offers: DataFrame, path: str) -> None:
    """Store one price summary per date at ``path``; a rerun replaces the dates it
    computes and keeps all others."""
    overwrite_partitions(price_bands.daily_price_summaries(offers), path, ["date"])


def run_trailing_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the price summaries of the long-term history and returns the bands over
    the last four weeks for every date."""
    out = new_run_dir(spark, "price-summaries")
    write_price_summaries(read_offers(spark, table_path(folder, "offer_history")), out)
    return price_bands.trailing_price_bands(read_parquet(spark, out, price_bands.SUMMARIES))


def run_snapshot_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each segment's poll times with the previous one."""
    return clearing.snapshot_pairs(_offers(spark, folder)).select("gpu_name", "num_gpus", "ts", "prev_ts")


def run_clearing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Clearing events of all tiers since the first poll."""
    return clearing.clearing_prices(_offers(spark, folder), tier="all")


def run_clearing_prices_verified(spark: SparkSession, folder: str) -> DataFrame:
    """Clearing events between verified hosts since the first poll."""
    return clearing.clearing_prices(_offers(spark, folder), tier="verified")


def run_clearing_price_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clearing-price distribution per segment."""
    return clearing.clearing_price_daily(_offers(spark, folder), tier="all")


def run_market_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Available supply ladder per segment at the newest poll."""
    return pricing.market_depth(_offers(spark, folder))


def run_cheapest_available(spark: SparkSession, folder: str) -> DataFrame:
    """Five cheapest available offers per model at the newest poll."""
    return pricing.cheapest_available(_offers(spark, folder))
