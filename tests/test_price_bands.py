"""Price bands from stored summaries against exact quantiles.  Rows of the small tests are made up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.operators import price_bands
from offerlens.plans import market_reports
from offerlens.session import new_run_dir
from offerlens.sources import read_offers, read_parquet, table_path


def assert_within_rank(row, prices):
    for name, q in price_bands.BANDS.items():
        low, high = np.quantile(prices, [max(q - 0.01, 0), min(q + 0.01, 1)])
        assert low - 1e-12 <= row[name] <= high + 1e-12, (name, row, len(prices))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_trailing_band_lies_within_one_percent_of_rank(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = read_offers(spark, table_path(folder, "offer_history")).toPandas()
    rows["date"] = rows["ts"].dt.date
    dates = sorted(rows["date"].unique())
    rows = rows[(rows["num_gpus"] > 0) & np.isfinite(rows["dph_total_usd"]) & rows["availability_state"].isin(["available", "rented"])]
    rows["price"] = rows["dph_total_usd"] / rows["num_gpus"]
    expected = {}
    for date in dates:
        part = rows[(rows["date"] <= date) & (rows["date"] > date - dt.timedelta(days=28))]
        for (name, state), group in part.groupby(["gpu_name", "availability_state"], dropna=False):
            expected[date, name if isinstance(name, str) else None, state] = group["price"].to_numpy()
    got = {(r.date, r.gpu_name, r.availability_state): r for r in market_reports.run_trailing_price_bands(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert row.prices == len(expected[key])
        assert_within_rank(row, expected[key])


def test_many_merged_days_keep_the_bound_and_reruns_replace_dates(spark):
    days, each = 40, 5000
    rows = (spark.range(days * each).withColumn("ts", F.timestamp_add("DAY", (F.col("id") % days).cast("int"), F.lit(dt.datetime(2025, 1, 1))))
            .withColumn("dph_total_usd", F.exp(F.randn(3) + (F.col("id") % days) / 10))
            .withColumns({"num_gpus": F.lit(2), "gpu_name": F.lit("A"), "availability_state": F.lit("rented")})).cache()
    path = new_run_dir(spark, "summaries")
    market_reports.write_price_summaries(rows, path)
    market_reports.write_price_summaries(rows.where("ts < '2025-01-03'"), path)
    stored = read_parquet(spark, path, price_bands.SUMMARIES)
    for since, until in (("2025-01-01", "2025-02-09"), ("2025-01-02", "2025-01-02"), ("2025-01-05", "2025-02-01")):
        [row] = price_bands.price_bands(stored, since, until).collect()
        prices = rows.where(F.to_date("ts").between(F.lit(since), F.lit(until))).toPandas()["dph_total_usd"] / 2
        assert row.prices == len(prices)
        assert_within_rank(row, prices)
