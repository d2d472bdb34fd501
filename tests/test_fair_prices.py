"""Expected prices against a dense least-squares solver."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerlens.operators import bidding
from offerlens.operators.least_squares import fit_least_squares
from offerlens.sources import offers_in


def dense_fit(rows: pd.DataFrame, y: np.ndarray, numbers: list[str], categories: list[str]) -> np.ndarray:
    columns = [np.ones(len(rows)), *[rows[c].to_numpy(float) for c in numbers]]
    for c in categories:
        codes = pd.factorize(rows[c].astype(object).where(rows[c].notna(), "missing"))[0]
        columns += list(np.eye(codes.max() + 1)[codes].T)
    x = np.column_stack(columns)
    return x @ np.linalg.lstsq(x, y, rcond=None)[0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_expected_prices_equal_dense_solver(spark, data_root, scale):
    offers = offers_in(spark, os.path.join(data_root, scale))
    got = bidding.fair_price_check(offers).toPandas().set_index("row_id").sort_index()
    rows = offers.where("availability_state = 'available' and dph_total_usd > 0 and num_gpus > 0 and reliability2 is not null").toPandas()
    price = (rows["dph_total_usd"] / rows["num_gpus"]).to_numpy()
    rows["expected"] = np.exp(dense_fit(rows, np.log(price), ["reliability2"], list(bidding.PRICE_ATTRIBUTES)))
    newest = offers.agg(F.max("ts")).toPandas().iloc[0, 0]
    want = rows[rows["ts"] == newest].set_index("row_id").sort_index()
    assert len(got) and list(got.index) == list(want.index)
    np.testing.assert_allclose(got["expected_price"], want["expected"], rtol=1e-8)
    np.testing.assert_allclose(got["price_ratio"] * got["expected_price"], got["price_per_gpu"], rtol=1e-12)


def test_matrix_kept_in_spark_gives_the_same_fit(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"a": rng.integers(0, 9, 300).astype(str), "b": rng.integers(0, 5, 300), "u": rng.random(300), "v": rng.random(300)})
    rows["twin"] = rows["a"] + "!"
    rows["y"] = rows["b"] * 2.0 + rows["u"] - 3 * rows["v"] + rng.random(300)
    table = spark.createDataFrame(rows)
    want = dense_fit(rows, rows["y"].to_numpy(), ["u", "v"], ["a", "b", "twin"])
    for most in (10 ** 6, 0):
        fit = fit_least_squares(table, F.col("y"), ["u", "v"], ["a", "b", "twin"], max_local=most)
        got = fit.predict(table, "fitted").toPandas()
        np.testing.assert_allclose(got.sort_values(["u", "v"])["fitted"], want[np.lexsort((rows["v"], rows["u"]))], rtol=1e-9)


def test_infinite_prices_and_empty_tables(spark, sf0001):
    offers = offers_in(spark, sf0001)
    one = F.when(F.col("row_id") % 50 == 0, math.inf).otherwise(F.col("dph_total_usd"))
    left = bidding.fair_price_check(offers.withColumn("dph_total_usd", one)).toPandas()
    assert len(left) and np.isfinite(left["price_ratio"]).all()
    assert bidding.fair_price_check(offers.limit(0)).collect() == []
