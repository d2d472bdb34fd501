"""Jobs for bidders and market watchers; see :mod:`offerlens.operators.bidding`.

Each ``run_*`` function takes a session and the folder holding the tables and returns
a lazy DataFrame; ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import bidding, listing, relisting, time_tree, turning_points
from offerlens.plans.sql_helpers import TIER_SQL
from offerlens.sources import offers_in, read_listing_dump, read_offers, table_path

BID_GUIDE_SQL = f"""
WITH o AS (
  SELECT *, dph_total_usd / nullif(num_gpus, 0) AS price, max(ts) OVER () AS newest, {TIER_SQL} AS own_tier
  FROM offer_snapshots),
r AS (SELECT * FROM o WHERE gpu_name IS NOT NULL AND ts >= newest - INTERVAL 168 HOUR),
t AS (SELECT 'all' AS tier, * FROM r UNION ALL SELECT own_tier, * FROM r WHERE own_tier IS NOT NULL),
p AS (SELECT gpu_name, num_gpus, ts, lag(ts) OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts) AS prev_ts
      FROM (SELECT DISTINCT gpu_name, num_gpus, ts FROM r)),
c AS (SELECT b.tier, b.gpu_name, b.num_gpus, count(*) AS n, quantile_cont(a.price, 0.5) AS median_price
      FROM t b JOIN p USING (gpu_name, num_gpus, ts)
      JOIN t a ON (a.tier, a.gpu_name, a.num_gpus, a.machine_id, a.ts) = (b.tier, b.gpu_name, b.num_gpus, b.machine_id, p.prev_ts)
      WHERE b.availability_state = 'rented' AND a.availability_state = 'available' AND a.price IS NOT NULL
        AND a.machine_id <> 0 GROUP BY ALL),
s AS (SELECT tier, gpu_name, num_gpus,
        count(*) FILTER (WHERE ts = newest AND availability_state = 'available') AS available_now,
        min(price) FILTER (WHERE ts = newest AND availability_state = 'available') AS lowest_price_now,
        count(*) FILTER (WHERE availability_state = 'rented')
          / nullif(count(*) FILTER (WHERE availability_state IN ('rented', 'available')), 0) AS occupancy
      FROM t GROUP BY ALL)
SELECT s.*, coalesce(c.n, 0) AS clearings, c.median_price AS median_clearing_price
FROM s LEFT JOIN c USING (tier, gpu_name, num_gpus)
"""

MARKET_CUBE_SQL = f"""
WITH o AS (
  SELECT gpu_name, geolocation, type, {TIER_SQL} AS tier, availability_state AS st,
    CASE WHEN num_gpus > 0 THEN dph_total_usd / num_gpus END AS price FROM offer_snapshots)
SELECT concat_ws(',', CASE WHEN grouping(gpu_name) = 0 THEN 'gpu_name' END,
    CASE WHEN grouping(geolocation) = 0 THEN 'geolocation' END, CASE WHEN grouping(type) = 0 THEN 'type' END,
    CASE WHEN grouping(tier) = 0 THEN 'tier' END) AS grouped_by,
  gpu_name, geolocation, type, tier,
  count(*) FILTER (WHERE st = 'rented') AS rented_offers, count(*) FILTER (WHERE st = 'available') AS available_offers,
  count(*) FILTER (WHERE st = 'rented') / nullif(count(*) FILTER (WHERE st IN ('rented', 'available')), 0) AS utilization,
  quantile_cont(price, 0.5) FILTER (WHERE st = 'rented') AS median_price_rented,
  quantile_cont(price, 0.1) FILTER (WHERE st = 'available') AS p10_price_available,
  quantile_cont(price, 0.5) FILTER (WHERE st = 'available') AS median_price_available,
  quantile_cont(price, 0.9) FILTER (WHERE st = 'available') AS p90_price_available
FROM o GROUP BY CUBE (gpu_name, geolocation, type, tier)
"""

RENTAL_REVENUE_DAILY_SQL = """
WITH l AS (
  SELECT * FROM offer_snapshots WHERE offer_id <> 0
  QUALIFY row_number() OVER (PARTITION BY offer_id, ts ORDER BY row_id DESC) = 1),
i AS (SELECT *, coalesce(lead(ts) OVER (PARTITION BY offer_id ORDER BY ts), ts + INTERVAL 360 SECOND) AS end_ts FROM l),
d AS (SELECT *, unnest(generate_series(date_trunc('day', ts), end_ts - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day
      FROM i WHERE (availability_state = 'rented' OR (availability_state IS NULL AND rented = 1))
        AND dph_total_usd IS NOT NULL),
h AS (SELECT *, epoch(least(end_ts, day + INTERVAL 1 DAY) - greatest(ts, day)) / 3600.0 AS hours FROM d)
SELECT CAST(day AS DATE) AS date, gpu_name, count(DISTINCT offer_id) AS offers,
  sum(hours * num_gpus * coalesce(gpu_frac, 1.0)) AS gpu_hours, sum(hours * dph_total_usd) AS revenue_usd,
  sum(hours * dph_total_usd) / nullif(sum(hours * num_gpus * coalesce(gpu_frac, 1.0)), 0) AS usd_per_gpu_hour
FROM h GROUP BY ALL
"""

TIME_TO_RENT_CURVE_SQL = """
WITH l AS (
  SELECT offer_id, ts, availability_state AS st, gpu_name FROM offer_snapshots WHERE offer_id <> 0
  QUALIFY row_number() OVER (PARTITION BY offer_id, ts ORDER BY row_id DESC) = 1),
m AS (SELECT *, row_number() OVER w AS rn, lag(st) OVER w AS before, lead(st) OVER w AS after, lead(ts) OVER w AS next_ts
      FROM l WINDOW w AS (PARTITION BY offer_id ORDER BY ts)),
b AS (SELECT * FROM m WHERE st = 'available' AND (rn = 1 OR before IS DISTINCT FROM 'available')),
e AS (SELECT * FROM m WHERE st = 'available' AND after IS DISTINCT FROM 'available'),
v AS (SELECT b.*, min(e.ts) AS last_ts FROM b JOIN e ON e.offer_id = b.offer_id AND e.ts >= b.ts GROUP BY ALL),
x AS (SELECT v.gpu_name, coalesce(e.after = 'rented', FALSE) AS rental,
        CAST(epoch(CASE WHEN e.after = 'rented' THEN e.next_ts ELSE e.ts END) - epoch(v.ts) AS BIGINT) AS seconds
      FROM v JOIN e ON e.offer_id = v.offer_id AND e.ts = v.last_ts
      WHERE v.ts > (SELECT min(ts) FROM offer_snapshots) AND NOT (v.rn > 1 AND v.before IS NULL)),
g AS (SELECT gpu_name, seconds, count(*) AS n, count(*) FILTER (WHERE rental) AS rented FROM x GROUP BY ALL),
q AS (SELECT *, sum(n) OVER (PARTITION BY gpu_name ORDER BY seconds DESC) AS waiting FROM g)
SELECT gpu_name, seconds, waiting, rented,
  product(1 - rented / waiting) OVER (PARTITION BY gpu_name ORDER BY seconds) AS share_waiting
FROM q WHERE rented > 0
"""

HOST_CHURN_SQL = """
WITH m AS (
  SELECT machine_id, max(ts) AS last_ts, count(*) FILTER (WHERE availability_state = 'rented') AS r,
    count(*) FILTER (WHERE availability_state = 'available') AS a
  FROM offer_history WHERE machine_id <> 0 GROUP BY machine_id),
g AS (SELECT DISTINCT m.*, h.gpu_name FROM m JOIN offer_history h ON h.machine_id = m.machine_id AND h.ts = m.last_ts
      WHERE m.last_ts <= (SELECT max(ts) FROM offer_history) - INTERVAL 336 HOUR)
SELECT CAST(last_ts AS DATE) AS date, gpu_name, count(*) AS machines_left, sum(r) AS rented_samples,
  sum(a) AS available_samples, sum(r) / nullif(sum(r) + sum(a), 0) AS occupancy_before
FROM g GROUP BY ALL
"""


def run_bid_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Supply, prices, occupancy and clearing prices of the last week per tier and segment."""
    return bidding.bid_guide(offers_in(spark, folder))


def run_market_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization and price bands by model, region, type and tier, with all subtotals."""
    return bidding.market_cube(offers_in(spark, folder))


def run_rental_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated rental revenue and rented GPU hours per day and model."""
    return bidding.rental_revenue_daily(offers_in(spark, folder))


def run_time_to_rent_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of available offers still waiting after each time, per model."""
    return bidding.time_to_rent_curve(offers_in(spark, folder))


def run_host_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Machines that stopped listing for good per day and model, with their occupancy before."""
    return bidding.host_churn(read_offers(spark, table_path(folder, "offer_history")))


def run_reconcile_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Offers that a full listing and the poll before it show differently."""
    dump = read_listing_dump(spark, table_path(folder, "listing_dump"))
    return listing.reconcile_listings(dump, offers_in(spark, folder))


def run_fair_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Offers available now with the price that their attributes make likely."""
    return bidding.fair_price_check(offers_in(spark, folder))


OFFER_VS_MARKET_SQL = """
WITH o AS (
  SELECT offer_id, min(ts) AS first_ts, max(ts) AS last_ts, first(gpu_name ORDER BY ts, row_id) AS gpu_name,
    count(*) FILTER (WHERE availability_state = 'rented') AS rented_samples,
    count(*) FILTER (WHERE availability_state = 'available') AS available_samples
  FROM offer_snapshots WHERE offer_id <> 0 GROUP BY offer_id),
m AS (
  SELECT o.offer_id, count(*) FILTER (WHERE s.availability_state = 'rented') AS market_rented_samples,
    count(*) FILTER (WHERE s.availability_state = 'available') AS market_available_samples
  FROM o LEFT JOIN offer_snapshots s ON s.gpu_name IS NOT DISTINCT FROM o.gpu_name AND s.ts BETWEEN o.first_ts AND o.last_ts
    AND s.offer_id <> o.offer_id
  GROUP BY o.offer_id)
SELECT *, rented_samples / nullif(rented_samples + available_samples, 0) AS occupancy,
  market_rented_samples / nullif(market_rented_samples + market_available_samples, 0) AS market_occupancy
FROM o JOIN m USING (offer_id)
"""


def run_offer_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy of each offer against that of its model while it was listed."""
    return time_tree.offer_vs_market(offers_in(spark, folder))


def run_relisted_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Machines that hosts relisted under a new offer id, with the gap and the change in price."""
    return relisting.relisted_offers(read_offers(spark, table_path(folder, "offer_history")))


def run_demand_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady occupancy in the long-term history of each model."""
    return turning_points.demand_turning_points(read_offers(spark, table_path(folder, "offer_history")))
