"""Any-range utilization, relisted offers and turning points against exhaustive searches.  Small series are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.operators import relisting, time_tree, turning_points
from offerlens.plans import bidding_reports
from offerlens.sources import offers_in, read_offers, table_path


def history(spark, data_root, scale):
    return read_offers(spark, table_path(os.path.join(data_root, scale), "offer_history"))


@pytest.mark.parametrize("since,until", [("2026-03-02 00:00:00", "2026-03-08 12:00:00"), ("2026-03-03 07:11:13", "2026-03-05 01:00:08"),
                                         ("2026-03-03 00:00:00", "2026-03-03 00:00:00"), ("2026-03-05", "2026-03-04"), ("2020-01-01", "2027-01-01")])
def test_range_equals_direct_sum(spark, sf0001, since, until):
    offers = offers_in(spark, sf0001)
    held = offers.where(F.col("ts").between(F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp")))
    expected = {r[0]: (r.rented, r.available) for r in held.groupBy("gpu_name").agg(
        F.count_if(F.col("availability_state") == "rented").alias("rented"),
        F.count_if(F.col("availability_state") == "available").alias("available")).collect()}
    got = time_tree.range_utilization(time_tree.count_tree(offers), since, until).collect()
    assert {r.gpu_name: (r.rented, r.available) for r in got} == expected


def test_a_year_is_a_few_dozen_cells(spark):
    cells = time_tree.covering_cells(F.lit("2025-02-03 04:05:06").cast("timestamp"), F.lit("2026-02-03 05:04:03").cast("timestamp"))
    found = spark.range(1).select(F.inline(cells)).collect()
    assert len(found) < 80
    assert sum(4 ** c.level for c in found) == 365 * 86400 + 3537 + 1


def test_relisting_equals_searching_all_pairs(spark, data_root):
    rng = random.Random(2)
    for _ in range(300):
        listings = sorted((s := rng.randrange(60), o, s + rng.randrange(12)) for o in range(rng.randrange(1, 9)))
        starts, offers, ends = map(np.array, zip(*listings))
        taken, expected = set(), []
        for start in starts:
            fits = [(-ends[j], offers[j], j) for j in range(len(ends)) if ends[j] < start <= ends[j] + 15 and j not in taken]
            expected.append(min(fits)[2] if fits else -1)
            taken.add(expected[-1])
        assert relisting.continued_listings(starts, ends, offers, 15) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relisted_offers_of_a_table(spark, data_root, scale):
    rows = history(spark, data_root, scale).where("offer_id != 0 and machine_id != 0").toPandas().sort_values(["ts", "row_id"])
    machines = defaultdict(list)
    for (machine, offer), r in rows.groupby(["machine_id", "offer_id"]):
        first, last = r[r["ts"] == r["ts"].min()].iloc[-1], r.iloc[-1]
        machines[machine].append((first["ts"], offer, last["ts"], first["dph_total_usd"], last["dph_total_usd"]))
    expected = {}
    for machine, listings in machines.items():
        taken = set()
        for start, offer, _, price, _ in sorted(listings, key=lambda x: x[:2]):
            fits = [x for x in listings if x[2] < start and (start - x[2]).total_seconds() <= 336 * 3600 and x[1] not in taken]
            if fits:
                old = max(fits, key=lambda x: (x[2], -x[1]))
                taken.add(old[1])
                expected[machine, offer] = (old[1], (start - old[2]).total_seconds() / 3600, old[4], price)
    got = relisting.relisted_offers(history(spark, data_root, scale)).collect()
    assert got and {(r.machine_id, r.offer_id) for r in got} == expected.keys() and len(got) == len(expected)
    for r in got:
        previous, gap, old, new = expected[r.machine_id, r.offer_id]
        assert r.previous_offer_id == previous and r.gap_hours == pytest.approx(gap)
        np.testing.assert_equal([np.nan if x is None else x for x in (r.old_price, r.new_price)], [old, new])
        if r.old_price and r.new_price is not None:
            assert r.price_change == pytest.approx(new / old - 1)
        else:
            assert r.price_change is None


def best_division(values):
    """All divisions of a short series, compared one by one."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    found = []
    for k in range(n):
        for cut in combinations(range(1, n), k):
            parts = np.split(values, cut)
            found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + 6 * noise * np.log(n) * len(parts), len(parts), (0, *cut)))
    least = min(found)[0]
    return list(min(f[1:] for f in found if f[0] <= least + 1e-9)[1])


def test_turning_points_equal_exhaustive_search():
    rng = np.random.default_rng(6)
    for n in (1, 2, 3, 5, 8, 11):
        for _ in range(12):
            steps = np.repeat(rng.integers(0, 4, n) / 4, 4)[:n]
            for series in (steps, steps + rng.normal(0, 0.02, n), rng.random(n), np.full(n, 0.5)):
                assert turning_points.steady_periods(series) == best_division(series)


def test_turning_points_of_a_table(spark, data_root):
    rows = bidding_reports.run_demand_turning_points(spark, os.path.join(data_root, "odd")).orderBy("gpu_name", "period").collect()
    assert rows
    for before, row in zip([None, *rows], rows):
        if row.period == 1:
            assert row.change is None
        else:
            assert before.gpu_name == row.gpu_name and before.period == row.period - 1 and before.end_ts < row.start_ts
            assert row.change == pytest.approx(row.mean_occupancy - before.mean_occupancy)
