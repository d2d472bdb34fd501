"""Jobs over the whole history of the offer table: time-weighted
occupancy, offer lifecycles and data quality.

Each ``run_*`` function takes a session and the folder holding the tables
and returns a lazy DataFrame; ``*_SQL`` constants state the same results in
plain SQL over views named after the tables (used by the test suite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import intervals, latest, lifecycle, offer_versions, quality
from offerlens.plans.sql_helpers import half_up_sql, pct_sql
from offerlens.sources import offers_in


def _hours_sql(sec: str) -> str:
    return half_up_sql(f"({sec}) / 3600.0", 3)


def _intervals_sql(bounded: str | None = None, poll: int = 360) -> str:
    """Per-row intervals; ``bounded`` names a CTE with columns s and u."""
    if bounded:
        src = f"(SELECT o.* FROM offer_snapshots o, {bounded} b WHERE o.ts BETWEEN b.s AND b.u)"
        end = (f"least(coalesce(lead(ts) OVER w, ts + INTERVAL {poll} SECOND), "
               f"(SELECT u FROM {bounded}))")
    else:
        src = "offer_snapshots"
        end = f"coalesce(lead(ts) OVER w, ts + INTERVAL {poll} SECOND)"
    return f"""SELECT *, ts AS start_ts, {end} AS end_ts,
      CAST(epoch({end}) - epoch(ts) AS BIGINT) AS sec
    FROM {src} WINDOW w AS (PARTITION BY offer_id ORDER BY ts, row_id)"""


DEFAULT_BOUNDS_CTE = ("b AS (SELECT min(ts) AS s, max(ts) + INTERVAL 360 SECOND AS u "
                      "FROM offer_snapshots)")

STATE_INTERVALS_SQL = f"""
SELECT row_id, offer_id, start_ts, end_ts, sec AS seconds FROM ({_intervals_sql()})
"""

OFFER_OCCUPANCY_SQL = f"""
WITH {DEFAULT_BOUNDS_CTE}, iv AS ({_intervals_sql("b")}),
a AS (
  SELECT offer_id, first(machine_id ORDER BY ts, row_id) AS machine_id,
    first(gpu_name ORDER BY ts, row_id) AS gpu_name, count(*) AS samples, sum(sec) AS t,
    sum(CASE WHEN rentable <> 0 THEN sec ELSE 0 END) AS av,
    sum(CASE WHEN rentable = 0 THEN sec ELSE 0 END) AS asr,
    sum(CASE WHEN rented = 1 THEN sec ELSE 0 END) AS api,
    sum(CASE WHEN rentable IS NULL THEN sec ELSE 0 END) AS unk
  FROM iv GROUP BY offer_id)
SELECT offer_id, machine_id, gpu_name, samples, {_hours_sql("t")} AS total_hours,
  {_hours_sql("av")} AS available_hours, {_hours_sql("asr")} AS assumed_rented_hours,
  {_hours_sql("api")} AS api_rented_hours, {_hours_sql("unk")} AS unknown_hours,
  {pct_sql("av", "t", 2)} AS available_pct, {pct_sql("asr", "t", 2)} AS assumed_rented_pct,
  {pct_sql("api", "t", 2)} AS api_rented_pct, {pct_sql("unk", "t", 2)} AS unknown_pct
FROM a WHERE samples >= 2 AND t > 0
"""

TOP_OCCUPIED_OFFERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY assumed_rented_pct DESC, assumed_rented_hours DESC,
                                offer_id) AS INTEGER) AS position, *
FROM ({OFFER_OCCUPANCY_SQL}) ORDER BY position LIMIT 50
"""


def _device_sql(bounded: str | None, cte: str = "") -> str:
    return f"""
WITH {cte + ", " if cte else ""}iv AS ({_intervals_sql(bounded)}),
a AS (SELECT offer_id, machine_id, gpu_name, sum(sec) AS t,
        sum(CASE WHEN rented = 1 THEN sec ELSE 0 END) AS r
      FROM iv GROUP BY ALL)
SELECT offer_id, machine_id, gpu_name, {pct_sql("r", "t", 2)} AS rented_pct,
  {_hours_sql("r")} AS rented_hours, {_hours_sql("t")} AS total_hours
FROM a WHERE t > 0
"""


DEVICE_OCCUPANCY_SQL = _device_sql(None)

DEVICE_OCCUPANCY_WINDOW_SQL = _device_sql(
    "b", "b AS (SELECT TIMESTAMPTZ '2026-03-05 00:00:00+00' AS s, "
         "TIMESTAMPTZ '2026-03-06 00:00:00+00' AS u)")

MACHINE_OCCUPANCY_SQL = f"""
WITH {DEFAULT_BOUNDS_CTE}, iv AS ({_intervals_sql("b")}),
a AS (SELECT machine_id, count(DISTINCT offer_id) AS offers, sum(sec) AS t,
        sum(CASE WHEN rentable = 0 THEN sec ELSE 0 END) AS asr,
        sum(CASE WHEN rented = 1 THEN sec ELSE 0 END) AS api
      FROM iv GROUP BY machine_id)
SELECT machine_id, offers, {_hours_sql("t")} AS total_hours,
  {_hours_sql("asr")} AS assumed_rented_hours, {_hours_sql("api")} AS api_rented_hours,
  {pct_sql("asr", "t", 2)} AS assumed_rented_pct, {pct_sql("api", "t", 2)} AS api_rented_pct
FROM a WHERE t > 0
"""

OFFER_LIFETIMES_SQL = """
SELECT offer_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples,
  count(DISTINCT ts) AS polls, count(DISTINCT machine_id) AS machines,
  count(*) FILTER (WHERE rented = 1) AS rented_samples,
  (epoch(max(ts)) - epoch(min(ts))) / 3600.0 AS listed_hours
FROM offer_snapshots GROUP BY offer_id
"""

RENTAL_SESSIONS_SQL = """
WITH s AS (
  SELECT offer_id, ts, arg_max_null(availability_state, row_id) AS st,
    count(*) AS n FROM offer_snapshots GROUP BY offer_id, ts),
m AS (
  SELECT *, coalesce(st = 'rented', FALSE) AS r,
    coalesce(lag(st = 'rented') OVER w, FALSE) AS pr,
    lead(ts) OVER w AS nts
  FROM s WINDOW w AS (PARTITION BY offer_id ORDER BY ts)),
g AS (
  SELECT *, sum(CASE WHEN r AND NOT pr THEN 1 ELSE 0 END)
    OVER (PARTITION BY offer_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT offer_id, min(ts) AS start_ts,
  coalesce(arg_max_null(nts, ts), max(ts) + INTERVAL 360 SECOND) AS end_ts,
  count(*) AS samples,
  (epoch(coalesce(arg_max_null(nts, ts), max(ts) + INTERVAL 360 SECOND)) - epoch(min(ts))) / 3600.0 AS hours
FROM g WHERE r GROUP BY offer_id, run
"""

POLL_GAPS_SQL = """
SELECT prev_ts, ts, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS gap_seconds FROM (
  SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev_ts FROM (SELECT DISTINCT ts FROM offer_snapshots))
WHERE epoch(ts) - epoch(prev_ts) > 720
"""

DUPLICATE_SAMPLES_SQL = """
WITH d AS (
  SELECT offer_id, ts, availability_state, count(*) AS c FROM offer_snapshots
  GROUP BY ts, offer_id, machine_id, gpu_name, num_gpus, gpu_frac, gpu_total_ram_gb,
    dph_total_usd, reliability2, geolocation, type, rentable, rented, verified, deverified,
    availability_state)
SELECT offer_id, ts, sum(c) AS rows, count(DISTINCT availability_state) AS states,
  sum(c) - count(*) AS exact_copies
FROM d GROUP BY offer_id, ts HAVING sum(c) > 1
"""

LATE_ROWS_SQL = """
SELECT row_id, ts, ahead_ts FROM (
  SELECT row_id, ts, max(ts) OVER (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    AS ahead_ts FROM offer_snapshots)
WHERE ahead_ts > ts
"""

ACTIVE_MACHINES_DAILY_SQL = """
SELECT CAST(ts AS DATE) AS date, gpu_name,
  count(DISTINCT CASE WHEN machine_id <> 0 THEN machine_id END) AS machines,
  count(DISTINCT CASE WHEN offer_id <> 0 THEN offer_id END) AS offers,
  count(*) AS samples
FROM offer_snapshots GROUP BY ALL
"""

OFFER_CHURN_DAILY_SQL = """
WITH k AS (SELECT offer_id, ts FROM offer_snapshots WHERE offer_id <> 0),
s AS (SELECT offer_id, CAST(min(ts) AS DATE) AS f, CAST(max(ts) AS DATE) AS l FROM k GROUP BY offer_id),
d AS (SELECT CAST(ts AS DATE) AS date, count(DISTINCT offer_id) AS live_offers FROM k GROUP BY 1)
SELECT d.date, (SELECT count(*) FROM s WHERE s.f = d.date) AS new_offers,
  (SELECT count(*) FROM s WHERE s.l = d.date) AS ended_offers, live_offers
FROM d
"""

FLAG_COVERAGE_SQL = """
SELECT CAST(ts AS DATE) AS date, count(*) AS rows,
  count(*) FILTER (WHERE verified IS NULL OR deverified IS NULL) AS missing_tier,
  count(*) FILTER (WHERE availability_state IS NULL) AS missing_state,
  count(*) FILTER (WHERE rentable IS NULL) AS unknown_rentable
FROM offer_snapshots GROUP BY 1
"""

POLL_COUNTS_SQL = """
SELECT ts, count(*) FILTER (WHERE availability_state = 'available') AS available,
  count(*) FILTER (WHERE availability_state = 'rented') AS rented,
  count(*) FILTER (WHERE availability_state = 'unavailable') AS unavailable,
  count_if(availability_state IS NULL OR availability_state NOT IN ('available', 'rented', 'unavailable'))
    AS other_state,
  count(*) AS total
FROM offer_snapshots GROUP BY ts
"""

PRICE_CHANGES_SQL = """
SELECT row_id, offer_id, ts, old_price, new_price FROM (
  SELECT row_id, offer_id, ts, lag(dph_total_usd) OVER w AS old_price, dph_total_usd AS new_price,
    row_number() OVER w AS rn
  FROM offer_snapshots WINDOW w AS (PARTITION BY offer_id ORDER BY ts, row_id))
WHERE rn > 1 AND old_price IS DISTINCT FROM new_price
"""

STATE_TRANSITIONS_SQL = """
WITH s AS (
  SELECT offer_id, ts, arg_max_null(availability_state, row_id) AS st, arg_max_null(gpu_name, row_id) AS g
  FROM offer_snapshots GROUP BY offer_id, ts),
p AS (SELECT *, lag(st) OVER w AS prev_st, row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY offer_id ORDER BY ts))
SELECT g AS gpu_name, prev_st AS from_state, st AS to_state, count(*) AS transitions
FROM p WHERE rn > 1 AND prev_st IS DISTINCT FROM st GROUP BY ALL
"""

STATE_DURATIONS_SQL = """
WITH s AS (
  SELECT offer_id, ts, arg_max_null(availability_state, row_id) AS st,
    arg_max_null(gpu_name, row_id) AS g FROM offer_snapshots WHERE offer_id <> 0 GROUP BY offer_id, ts),
m AS (
  SELECT *, lead(ts) OVER w AS nts,
    CASE WHEN row_number() OVER w = 1 OR lag(st) OVER w IS DISTINCT FROM st THEN 1 ELSE 0 END AS start
  FROM s WINDOW w AS (PARTITION BY offer_id ORDER BY ts)),
r AS (SELECT *, sum(start) OVER (PARTITION BY offer_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS spell FROM m),
sp AS (
  SELECT offer_id, spell, arg_min_null(st, ts) AS st, arg_min_null(g, ts) AS g, min(ts) AS start_ts,
    arg_max_null(nts, ts) AS nts, max(ts) AS last_ts FROM r GROUP BY offer_id, spell),
h AS (
  SELECT g AS gpu_name, st AS availability_state, nts IS NOT NULL AS ended,
    (epoch(coalesce(nts, last_ts + INTERVAL 360 SECOND)) - epoch(start_ts)) / 3600.0 AS hours FROM sp)
SELECT gpu_name, availability_state, count(*) AS spells, count(*) FILTER (WHERE ended) AS ended_spells,
  avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY ALL
"""

PRICE_CUTS_SQL = """
WITH s AS (
  SELECT offer_id, ts, arg_max_null(availability_state, row_id) AS st,
    arg_max_null(dph_total_usd, row_id) AS p, arg_max_null(gpu_name, row_id) AS g
  FROM offer_snapshots WHERE offer_id <> 0 GROUP BY offer_id, ts),
m AS (
  SELECT *, lag(st) OVER w AS pst, lag(p) OVER w AS pp,
    min(CASE WHEN st = 'rented' THEN ts END) OVER (PARTITION BY offer_id ORDER BY ts
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nr
  FROM s WINDOW w AS (PARTITION BY offer_id ORDER BY ts))
SELECT g AS gpu_name, count(*) AS cuts, count(DISTINCT offer_id) AS offers,
  avg(100.0 * (pp - p) / nullif(pp, 0)) AS mean_cut_pct,
  count(*) FILTER (WHERE nr <= ts + INTERVAL 24 HOUR) AS rented_within
FROM m WHERE st = 'available' AND pst = 'available' AND p < pp GROUP BY g
"""

TIME_TO_RENT_SQL = """
SELECT offer_id, ts_avail, ts_rented, (epoch(ts_rented) - epoch(ts_avail)) / 3600.0 AS hours_to_rent
FROM (SELECT offer_id, min(ts) FILTER (WHERE rented = 0) AS ts_avail,
        min(ts) FILTER (WHERE rented = 1) AS ts_rented
      FROM offer_snapshots GROUP BY offer_id)
WHERE ts_rented > ts_avail AND (epoch(ts_rented) - epoch(ts_avail)) / 3600.0 <= 48
"""

TIME_TO_RENT_BY_GPU_SQL = f"""
WITH t AS ({TIME_TO_RENT_SQL}),
g AS (SELECT offer_id, first(gpu_name ORDER BY ts, row_id) AS gpu_name
      FROM offer_snapshots WHERE rented = 0 GROUP BY offer_id)
SELECT g.gpu_name, count(*) AS offers, avg(hours_to_rent) AS mean_hours,
  quantile_cont(hours_to_rent, 0.5) AS median_hours, quantile_cont(hours_to_rent, 0.9) AS p90_hours
FROM t JOIN g USING (offer_id) GROUP BY g.gpu_name
"""


def _offers(spark: SparkSession, folder: str) -> DataFrame:
    return offers_in(spark, folder)


def run_offer_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted state shares per offer over the whole table."""
    return intervals.offer_occupancy(_offers(spark, folder))


def run_top_occupied_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty most occupied offers."""
    return intervals.top_occupied_offers(_offers(spark, folder), 50)


def run_device_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted rented share per offer, machine and model, all history."""
    return intervals.device_occupancy(_offers(spark, folder))


def run_device_occupancy_window(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted rented share for the UTC day 2026-03-05."""
    return intervals.device_occupancy(_offers(spark, folder), since="2026-03-05 00:00:00",
                                      until="2026-03-06 00:00:00")


def run_state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The interval of every row."""
    return intervals.state_intervals(_offers(spark, folder))


def run_sample_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-weighted shares per model and size over all history."""
    return latest.sample_occupancy(_offers(spark, folder))


def run_machine_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted occupancy per machine."""
    return intervals.machine_occupancy(_offers(spark, folder))


def run_segment_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Time-weighted occupancy per model and size."""
    return intervals.segment_occupancy(_offers(spark, folder))


def run_offer_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting and sampling of each offer."""
    return lifecycle.offer_lifetimes(_offers(spark, folder))


def run_rental_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive rented polls per offer."""
    return lifecycle.rental_sessions(_offers(spark, folder))


def run_occupancy_then_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The combined mode: the occupancy report, then the latest report, in
    one frame with a ``section`` column, each section in its own order.
    The order is a distributed sort on the reports' keys (the occupancy
    section has one row per offer, so it is never numbered in one task)."""
    offers = _offers(spark, folder)
    occ = intervals.offer_occupancy(offers).select(F.lit("occupancy").alias("section"), "*")
    rep = latest.latest_report(offers).select(F.lit("latest").alias("section"), "*")
    both = occ.unionByName(rep, allowMissingColumns=True)
    return both.orderBy(F.when(F.col("section") == "occupancy", 0).otherwise(1),
                        F.col("assumed_rented_pct").desc_nulls_last(),
                        F.col("assumed_rented_hours").desc_nulls_last(),
                        F.col("offer_id").asc(), *latest.default_order())


def run_poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Collector outages longer than two polls."""
    return quality.poll_gaps(_offers(spark, folder))


def run_duplicate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Offers sampled more than once in one poll."""
    return quality.duplicate_samples(_offers(spark, folder))


def run_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written after rows of a later poll."""
    return quality.late_rows(_offers(spark, folder))


def run_active_machines_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct machines and offers per day and model."""
    return lifecycle.active_machines_daily(_offers(spark, folder))


def run_approx_active_machines_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct machines and offers per day and model."""
    return lifecycle.active_machines_daily(_offers(spark, folder), approximate=True)


def run_offer_churn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New, ended and live offers per day."""
    return lifecycle.offer_churn_daily(_offers(spark, folder))


def run_flag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day coverage of the tier, state and rentable columns."""
    return quality.flag_coverage(_offers(spark, folder))


def run_poll_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per state and in total for every poll."""
    return quality.poll_counts(_offers(spark, folder))


def run_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of an offer's price between consecutive samples."""
    return lifecycle.price_changes(_offers(spark, folder))


def run_state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of state changes between consecutive polls per model."""
    return lifecycle.state_transitions(_offers(spark, folder))


def run_state_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long offers stay in each availability state, per model."""
    return lifecycle.state_durations(_offers(spark, folder))


def run_price_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Price cuts of available offers per model and how often they rent soon after."""
    return lifecycle.price_cuts(_offers(spark, folder))


def run_time_to_rent(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from first not-rented to first rented sample, within 48 h."""
    return lifecycle.time_to_rent(_offers(spark, folder)).drop("gpu_name")


def run_time_to_rent_by_gpu(spark: SparkSession, folder: str) -> DataFrame:
    """Typical hours to first rent per model."""
    return lifecycle.time_to_rent_by_gpu(_offers(spark, folder))


OFFER_VERSIONS_SQL = """
WITH s AS (SELECT offer_id, ts, arg_max_null(availability_state, row_id) AS st, arg_max_null(dph_total_usd, row_id) AS price
           FROM offer_snapshots WHERE offer_id <> 0 GROUP BY ALL),
n AS (SELECT *, CASE WHEN lag(ts) OVER w IS NOT NULL AND st IS NOT DISTINCT FROM lag(st) OVER w
                      AND price IS NOT DISTINCT FROM lag(price) OVER w THEN 0 ELSE 1 END AS is_new
      FROM s WINDOW w AS (PARTITION BY offer_id ORDER BY ts)),
r AS (SELECT *, sum(is_new) OVER (PARTITION BY offer_id ORDER BY ts) AS run FROM n),
v AS (SELECT offer_id, run, min(ts) AS valid_from, max(ts) AS last_ts, any_value(st) AS availability_state,
        any_value(price) AS dph_total_usd, count(*) AS samples FROM r GROUP BY ALL)
SELECT offer_id, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY offer_id ORDER BY valid_from),
           CASE WHEN last_ts < (SELECT max(ts) FROM offer_snapshots) THEN last_ts + INTERVAL 360 SECOND END) AS valid_to,
  availability_state, dph_total_usd, samples
FROM v
"""


def run_offer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which an offer's state and price stayed the same."""
    return offer_versions.offer_versions(offers_in(spark, folder))
