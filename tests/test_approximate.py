"""Approximate reports stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pytest

from frames import duck
from offerlens.plans import history_reports, market_reports


def _band(con, sql_values: str, q: float):
    lo, hi = max(q - 0.01, 0.0), min(q + 0.01, 1.0)
    return con.execute(f"SELECT quantile_cont(v, {lo}), quantile_cont(v, {hi}) FROM ({sql_values})").fetchone()


def _within(value, lo, hi):
    if lo is None:
        return value is None or (isinstance(value, float) and math.isnan(value))
    return lo - 1e-9 <= value <= hi + 1e-9


def test_approx_price_quantiles_within_one_percent_of_rank(spark, sf001):
    con = duck(sf001)
    rows = market_reports.run_approx_price_quantiles(spark, sf001).collect()
    assert rows
    for r in rows:
        name = "gpu_name IS NULL" if r["gpu_name"] is None else f"gpu_name = $${r['gpu_name']}$$"
        rented = 1 if r["side"] == "rented" else 0
        values = (f"SELECT dph_total_usd / num_gpus AS v FROM offer_snapshots WHERE {name} "
                  f"AND rented = {rented} AND dph_total_usd IS NOT NULL AND num_gpus > 0")
        for col, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9)):
            lo, hi = _band(con, values, q)
            assert _within(r[col], lo, hi), (r["gpu_name"], r["side"], col, r[col], lo, hi)


def test_approx_daily_rollup_matches_exact_counts(spark, sf001):
    approx = {tuple(r[:4]): r for r in market_reports.run_approx_daily_rollup(spark, sf001).collect()}
    exact = {tuple(r[:4]): r for r in market_reports.run_daily_rollup(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a["rented_offers"], a["available_offers"], a["utilization_pct"]) == \
            (e["rented_offers"], e["available_offers"], e["utilization_pct"])
        for col in ("median_price_rented", "median_price_avail", "p10_price_avail", "p90_price_avail"):
            assert (a[col] is None) == (e[col] is None), (k, col)


def test_approx_active_machines_within_five_percent(spark, sf001):
    approx = {(r["date"], r["gpu_name"]): r for r in
              history_reports.run_approx_active_machines_daily(spark, sf001).collect()}
    exact = {(r["date"], r["gpu_name"]): r for r in
             history_reports.run_active_machines_daily(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        for col in ("machines", "offers"):
            assert abs(approx[k][col] - e[col]) <= 0.05 * e[col], (k, col)
        assert approx[k]["samples"] == e["samples"]


def test_quantiles_over_value_ranges(spark):
    import numpy as np
    from pyspark.sql import functions as F
    from offerlens.operators.quantiles import QuantileFrame
    values = [-3.5, -3.49, 0.0, 0.0, 1e-9, 1.0, 1.001, 1.002, 1.002, 7.0, 1e9, None]
    qf = QuantileFrame(spark.createDataFrame([("g", v) for v in values], "g string, v double"), ["g"], F.col("v"))
    probs = [0.0, 0.1, 0.33, 0.5, 0.77, 1.0]
    row = qf.frame.groupBy("g").agg(*[qf.quantile(q).alias(f"q{i}") for i, q in enumerate(probs)]).first()
    assert list(row)[1:] == pytest.approx(list(np.quantile(values[:-1], probs)))
