"""Price bands over any span of days, from one stored summary per day.

A summary holds a quantile sketch per model and state.  Sketches merge without reading the rows
again, and merging any number of them keeps a rank error of about 0.2%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions import price_per_gpu

SKETCH_SIZE = 2000
# Ranks at which a merged sketch is read; groups with fewer prices are read exactly.
RANKS = 1000
BANDS = {"p10": 0.1, "median": 0.5, "p90": 0.9}
GROUP = ["gpu_name", "availability_state"]
SUMMARIES = T.StructType([
    T.StructField("gpu_name", T.StringType()), T.StructField("availability_state", T.StringType()),
    T.StructField("prices", T.LongType()), T.StructField("sketch", T.BinaryType()), T.StructField("date", T.DateType())])


def daily_price_summaries(offers: DataFrame) -> DataFrame:
    """Number and sketch of the per-GPU prices per UTC date, model and availability state.

    Finite prices of available and rented offers with GPUs count.  Every date on
    which the table has rows has a summary, if only an empty one."""
    finite = F.abs("dph_total_usd") < F.lit(float("inf"))
    counts = finite & (F.col("num_gpus") > 0) & F.col("availability_state").isin("available", "rented")
    priced = offers.select(*GROUP, F.to_date("ts").alias("date"), F.when(counts, price_per_gpu()).alias("price"))
    return priced.groupBy(*GROUP, "date").agg(
        F.count("price").alias("prices"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("sketch")
    ).select(*SUMMARIES.fieldNames())


def _bands(merged: DataFrame) -> DataFrame:
    """Reads interpolated quantiles off the merged sketches."""
    ranks = F.lit([(i + 0.5) / RANKS for i in range(RANKS)])
    read = merged.where("prices > 0").withColumn("_read", F.kll_sketch_get_quantile_double("sketch", ranks))

    def value(place: Column) -> Column:
        return F.get("_read", F.floor((place + 0.5) / F.col("prices") * RANKS).cast("int"))

    def band(q: float) -> Column:
        at = (F.col("prices") - 1) * F.lit(q)
        low, high = value(F.floor(at)), value(F.ceil(at))
        return low + (high - low) * (at - F.floor(at))
    return read.select(*[c for c in merged.columns if c != "sketch"], *[band(q).alias(name) for name, q in BANDS.items()])


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return (summaries.where("prices > 0").groupBy(*by)
            .agg(F.sum("prices").alias("prices"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))


def price_bands(summaries: DataFrame, since, until) -> DataFrame:
    """Price bands per model and state over the dates from ``since`` to ``until``, both included."""
    span = F.col("date").between(F.lit(since).cast("date"), F.lit(until).cast("date"))
    return _bands(_merged(summaries.where(span), *GROUP))


def trailing_price_bands(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For every date with a summary, the price bands over the ``days`` dates that end with it."""
    dates = summaries.select("date").distinct()
    serves = F.explode(F.sequence("date", F.date_add("date", days - 1)))
    spread = summaries.where("prices > 0").select(*GROUP, "prices", "sketch", serves.alias("date"))
    return _bands(_merged(spread.join(dates, "date"), "date", *GROUP))
