"""Jobs over the newest snapshot of the offer table.

Each ``run_*`` function takes a session and the folder holding the tables
and returns the report as a lazy DataFrame.  The ``*_SQL`` constants state
the same results in plain SQL over views named after the tables; the test
suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import latest, snapshots
from offerlens.plans.sql_helpers import half_up_sql, mean_sql
from offerlens.session import new_run_dir
from offerlens.sources import export_tsv, offers_in, read_tsv_as_text


LATEST_UTILIZATION_SQL = f"""
SELECT gpu_name, coalesce(type, 'any') AS type,
  CASE WHEN verified = 1 THEN 'verified' WHEN deverified = 1 THEN 'deverified'
       ELSE 'unverified' END AS verification_status,
  count(*) FILTER (WHERE rented = 1) AS rented_offers, count(*) FILTER (WHERE rented = 0) AS available_offers,
  {half_up_sql("100.0 * count(*) FILTER (WHERE rented = 1) / count(*)", 1)} AS utilization_pct,
  {half_up_sql(mean_sql("CASE WHEN rented = 1 THEN dph_total_usd END"), 3)} AS avg_price_rented,
  {half_up_sql(mean_sql("CASE WHEN rented = 0 THEN dph_total_usd END"), 3)} AS avg_price_available
FROM offer_snapshots WHERE ts = (SELECT max(ts) FROM offer_snapshots)
GROUP BY ALL
"""

WHOLE_GPU_UTILIZATION_SQL = f"""
SELECT gpu_name, {half_up_sql("100.0 * count(*) FILTER (WHERE rented = 1) / count(*)", 1)} AS util_pct
FROM offer_snapshots
WHERE ts = (SELECT max(ts) FROM offer_snapshots) AND coalesce(gpu_frac, 1.0) >= 0.999
GROUP BY gpu_name
"""

MARKET_SNAPSHOT_SQL = """
SELECT row_id, offer_id, machine_id, dph_total_usd / num_gpus AS price_per_gpu, availability_state
FROM offer_snapshots
WHERE ts = (SELECT max(ts) FROM offer_snapshots) AND gpu_name = 'RTX 4090' AND num_gpus = 1
  AND verified = 1 AND deverified = 0
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM offer_snapshots WHERE ts = (SELECT max(ts) FROM offer_snapshots)
"""

HOST_TIER_SPLIT_SQL = """
SELECT row_id, offer_id,
  CASE WHEN deverified = 1 THEN 'deverified'
       WHEN verified = 1 AND deverified = 0 THEN 'verified'
       WHEN verified = 0 AND deverified = 0 THEN 'unverified' END AS tier
FROM offer_snapshots
WHERE deverified = 1 OR (verified IN (0, 1) AND deverified = 0)
"""

TIME_BOUNDS_SQL = """
SELECT min(ts) AS first_ts, max(ts) AS last_ts FROM offer_snapshots
"""


def run_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report at the newest snapshot of ``folder``'s offer table."""
    return latest.latest_report(offers_in(spark, folder))


def run_latest_report_by_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Latest report split into verified hosts and all others."""
    return latest.latest_report_by_verification(offers_in(spark, folder))


def run_latest_report_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Latest report for model tokens '4090,5090' and GPU counts '1,2,4'."""
    return latest.latest_report(offers_in(spark, folder), "4090,5090", "1,2,4")


def run_sorted_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest report ordered by utilized price, descending."""
    return latest.sort_report(latest.latest_report(offers_in(spark, folder)), "-price_util_avg")


def run_latest_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Rented-flag utilization by model, type and verification status."""
    return latest.latest_utilization(offers_in(spark, folder))


def run_whole_gpu_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Rented share of whole-GPU offers per model at the newest snapshot."""
    return latest.whole_gpu_utilization(offers_in(spark, folder))


def run_market_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Verified single RTX 4090 offers at the newest snapshot."""
    return snapshots.market_snapshot(offers_in(spark, folder), "RTX 4090", 1, "verified")


def run_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the newest snapshot."""
    return snapshots.latest_snapshot(offers_in(spark, folder))


def run_host_tier_split(spark: SparkSession, folder: str) -> DataFrame:
    """Host tier of every row that has one."""
    return snapshots.host_tier_split(offers_in(spark, folder))


def run_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last poll time of the offer table."""
    return snapshots.time_bounds(offers_in(spark, folder))


def run_export_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the latest report as a TSV file with a header into a new run
    folder and returns the file read back as text."""
    report = latest.latest_report(offers_in(spark, folder))
    out = f"{new_run_dir(spark, 'latest-report')}/tsv"
    export_tsv(report, out)
    return read_tsv_as_text(spark, out, latest.REPORT_COLUMNS)
