"""Prices no market has, as a payload may still hold them: no report may stop at one."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from offerlens.functions import exact_mean, round_half_up
from offerlens.operators import  pricing
from offerlens.sources import offers_in


@pytest.fixture(scope="module")
def offers(spark, sf0001):
    """The offer table with an extreme price in some polls of every hour."""
    rows = offers_in(spark, sf0001)
    extreme = F.element_at(F.array(*map(F.lit, (math.inf, -math.inf, 1e30, -1e30))), (F.col("row_id") % 4 + 1).cast("int"))
    return rows.withColumn("dph_total_usd", F.when(F.crc32(F.col("row_id").cast("string")) % 7 == 0, extreme)
                           .otherwise(F.col("dph_total_usd"))).cache()


def test_defined_results(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", math.inf), ("a", 3.0), ("b", 1e30), ("b", 1e30), ("c", -math.inf), ("c", 2.0),
                                  ("d", math.inf), ("d", math.inf), ("d", 1.0)], "gpu_name string, dph_total_usd double")
    means = {r[0]: r[1] for r in rows.groupBy("gpu_name").agg(round_half_up(exact_mean("dph_total_usd"), 3)).collect()}
    assert means == {"a": math.inf, "b": 1e30, "c": -math.inf, "d": math.inf}
    rented = rows.withColumns({"num_gpus": F.lit(1), "rented": F.lit(1)})
    found = {r.gpu_name: r for r in pricing.price_distribution(rented, quantiles={"median": 0.5, "p25": 0.25}).collect()}
    assert (found["a"].median, found["a"].p25) == (3.0, 2.0)
    assert (found["b"].median, found["c"].median, found["d"].median) == (1e30, -math.inf, math.inf)
