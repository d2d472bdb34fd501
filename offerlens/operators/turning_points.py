"""Periods of steady demand, and when one gave way to the next."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.utilization import state_occupancy

# Totals that differ by less count as equal.
EQUAL = 1e-9
PENALTY = 6.0


def steady_periods(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Starts of the periods that divide a series at the least total.

    The total is the squared deviation of all values from their period's mean, plus per period ``penalty`` times
    the noise (half the mean squared step) times the logarithm of the length.  Of equal totals
    the fewest periods win, then the earlier start where divisions first differ.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    per_period = penalty * noise * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    total, periods, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    # The best division of each rest of the series, from its end: ``ends`` are the periods' possible ends.
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        rest = np.maximum(spread, 0) + total[ends]
        least = rest.min()
        equal = ends[rest <= least + EQUAL]
        fewest = periods[equal].min()
        following[start] = equal[periods[equal] == fewest].min()
        total[start], periods[start] = least + per_period, fewest + 1
        # An end that is worse than a new period here stays so for all earlier starts.
        ends = np.append(ends[rest <= total[start] + EQUAL], start)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def demand_turning_points(offers: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Periods of steady occupancy per model, numbered by time, and the change from one to the next.

    Occupancy is that of the availability states at each poll; polls without a rented or available
    row and rows without a model are left out.  A task holds one number per poll of a model."""
    series = (state_occupancy(offers.where("gpu_name IS NOT NULL"), ["gpu_name", "ts"]).where("occupancy IS NOT NULL")
              .select("gpu_name", F.unix_seconds("ts").alias("second"), "occupancy"))

    def divide(polls: pd.DataFrame) -> pd.DataFrame:
        polls = polls.sort_values("second")
        seconds, values = polls["second"].to_numpy(), polls["occupancy"].to_numpy()
        starts = steady_periods(values, penalty)
        ends = [*starts[1:], len(values)]
        means = [values[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "gpu_name": polls["gpu_name"].iloc[0], "period": range(1, len(starts) + 1), "start": seconds[starts],
            "end": seconds[np.array(ends) - 1], "polls": np.subtract(ends, starts), "mean_occupancy": means,
            "change": pd.Series(means).diff()})
    periods = series.groupBy("gpu_name").applyInPandas(
        divide, "gpu_name string, period int, start long, end long, polls long, mean_occupancy double, change double")
    return periods.select("gpu_name", "period", F.timestamp_seconds("start").alias("start_ts"),
                          F.timestamp_seconds("end").alias("end_ts"), "polls", "mean_occupancy",
                          F.when(F.col("period") > 1, F.col("change")).alias("change"))
