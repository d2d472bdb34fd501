"""A hand-worked ten-row timeline: four polls six minutes apart, offers that
appear, change state, go missing and carry NULLs.  Expected values were
worked out by hand from the report definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerlens.functions import verification_status
from offerlens.operators import intervals, latest, lifecycle, pricing, snapshots, utilization
from offerlens.schema import OFFERS

P = [dt.datetime(2025, 1, 1, 0, m) for m in (0, 6, 12, 18)]

# Made-up offers: row_id, poll, offer, machine, name, gpus, price, rentable,
# rented, verified, deverified, state
ROWS = [
    (1, 0, 1, 10, "RTX 4090", 1, 0.40, 1, 0, 1, 0, "available"),
    (2, 1, 1, 10, "RTX 4090", 1, 0.50, 1, 0, 1, 0, "available"),
    (3, 2, 1, 10, "RTX 4090", 1, 0.60, 0, 1, 1, 0, "rented"),
    (4, 3, 1, 10, "RTX 4090", 1, 0.60, 0, 1, 1, 0, "rented"),
    (5, 0, 2, 20, "RTX 4090", 1, 0.30, 1, 0, 0, 0, "available"),
    (6, 3, 2, 20, "RTX 4090", 1, 0.40, 0, 1, 0, 0, "rented"),
    (7, 2, 3, 30, "H100", 8, 16.00, 0, 1, 1, 1, "rented"),
    (8, 3, 3, 30, "H100", 8, 16.00, 0, 0, 1, 1, "unavailable"),
    (9, 3, 4, 40, None, 12, 6.00, None, 0, 0, 0, "available"),
    (10, 3, 5, 50, "RTX 4090", 1, 0.20, 1, 0, 0, 1, "available"),
]


@pytest.fixture(scope="module")
def offers(spark):
    data = [(r, P[p], o, m, n, g, 1.0, None, price, None, None, None, rb, rd, v, d, s)
            for r, p, o, m, n, g, price, rb, rd, v, d, s in ROWS]
    cols = ["row_id", "ts", "offer_id", "machine_id", "gpu_name", "num_gpus", "gpu_frac",
            "gpu_total_ram_gb", "dph_total_usd", "reliability2", "geolocation", "type",
            "rentable", "rented", "verified", "deverified", "availability_state"]
    df = spark.createDataFrame(data, OFFERS)
    assert df.columns == cols
    return df.cache()


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_latest_report(offers):
    got = latest.latest_report(offers).collect()
    expected = [
        (1, "RTX 4090", "1x", 3, 1, 2, 2, 0, 0, 66.7, 66.7, 0.2, 0.5, 0.3335, 1, 1, 42.86, 42.86, 7),
        (2, "H100", "8x", 1, 0, 1, 0, 1, 0, 100.0, 0.0, None, 16.0, 2.0, 1, 1, 100.0, 50.0, 2),
        (3, None, "10x+", 1, 0, 0, 0, 0, 1, 0.0, 0.0, None, None, None, 0, 0, 0.0, 0.0, 0),
    ]
    assert [tuple(r) for r in got] == expected


def test_offer_occupancy(offers):
    got = rows(intervals.offer_occupancy(offers), "offer_id", "machine_id", "gpu_name", "samples",
               "total_hours", "available_hours", "assumed_rented_hours", "api_rented_hours",
               "unknown_hours", "available_pct", "assumed_rented_pct", "api_rented_pct", "unknown_pct")
    assert got == [
        (3, 30, "H100", 2, 0.2, 0.0, 0.2, 0.1, 0.0, 0.0, 100.0, 50.0, 0.0),
        (1, 10, "RTX 4090", 4, 0.4, 0.2, 0.2, 0.2, 0.0, 50.0, 50.0, 50.0, 0.0),
        (2, 20, "RTX 4090", 2, 0.4, 0.3, 0.1, 0.1, 0.0, 75.0, 25.0, 25.0, 0.0),
    ]


def test_offer_occupancy_until_last_poll(offers):
    got = {r["offer_id"]: r for r in intervals.offer_occupancy(offers, until=P[3]).collect()}
    assert got[2]["samples"] == 2 and got[2]["total_hours"] == 0.3
    assert got[2]["available_hours"] == 0.3


def test_device_occupancy(offers):
    got = {r["offer_id"]: r["rented_pct"] for r in intervals.device_occupancy(offers).collect()}
    assert got == {1: 50.0, 2: 25.0, 3: 50.0, 4: 0.0, 5: 0.0}


def test_daily_rollup(offers):
    r = [x for x in pricing.daily_rollup(offers).collect() if x["gpu_name"] == "RTX 4090"][0]
    assert (r["rented_offers"], r["available_offers"], r["utilization_pct"]) == (3, 4, 42.86)
    assert r["median_price_rented"] == pytest.approx(0.60)
    assert r["median_price_avail"] == pytest.approx(0.35)
    assert r["p10_price_avail"] == pytest.approx(0.23)
    assert r["p90_price_avail"] == pytest.approx(0.47)


def test_whole_gpu_utilization(offers):
    got = {r["gpu_name"]: r["util_pct"] for r in latest.whole_gpu_utilization(offers).collect()}
    assert got == {"RTX 4090": 66.7, "H100": 0.0, None: 0.0}


def test_state_occupancy_at_last_poll(offers):
    at = utilization.state_occupancy(offers.where(F.col("ts") == P[3]), ["gpu_name"]).collect()
    got = {r["gpu_name"]: r["occupancy"] for r in at}
    assert got["RTX 4090"] == pytest.approx(2 / 3)
    assert got["H100"] is None and got[None] == 0.0


def test_time_to_rent(offers):
    got = rows(lifecycle.time_to_rent(offers), "offer_id", "hours_to_rent")
    assert sorted(got) == [(1, pytest.approx(0.2)), (2, pytest.approx(0.3))]
    assert lifecycle.time_to_rent(offers, max_hours=0.25).count() == 1


def test_host_tiers(offers):
    got = {r["offer_id"]: r["tier"] for r in snapshots.host_tier_split(offers).collect()}
    assert {o for o, t in got.items() if t == "verified"} == {1}
    assert {o for o, t in got.items() if t == "deverified"} == {3, 5}
    assert {o for o, t in got.items() if t == "unverified"} == {2, 4}


def test_verification_status_prefers_verified(offers):
    got = {(r["gpu_name"], r["verification_status"]) for r in latest.latest_utilization(offers).collect()}
    assert ("H100", "verified") in got
    full = offers.select("offer_id", verification_status().alias("s")).where("offer_id = 3").collect()
    assert {r["s"] for r in full} == {"verified"}


def test_rental_sessions(offers):
    got = rows(lifecycle.rental_sessions(offers), "offer_id", "start_ts", "end_ts", "samples")
    assert sorted(got) == [(1, P[2], P[3] + dt.timedelta(seconds=360), 2),
                           (2, P[3], P[3] + dt.timedelta(seconds=360), 1),
                           (3, P[2], P[3], 1)]


def test_price_changes_across_chunks(offers):
    for chunk in (1, 2, 3, 1 << 20):
        got = rows(lifecycle.price_changes(offers, block_rows=chunk), "row_id", "old_price", "new_price")
        assert sorted(got) == [(2, 0.4, 0.5), (3, 0.5, 0.6), (6, 0.3, 0.4)], chunk


def test_market_depth_across_chunks(offers):
    for chunk in (1, 3, 1 << 20):
        got = rows(pricing.market_depth(offers, chunk_rows=chunk), "row_id", "depth_rank", "cumulative_gpus")
        assert sorted(got) == [(10, 1, 1.0)]


def test_state_durations(offers):
    got = {(r["gpu_name"], r["availability_state"]): r for r in lifecycle.state_durations(offers).collect()}
    avail = got[("RTX 4090", "available")]
    # Offer 1 available 00:00-00:12, offer 2 00:00-00:18, offer 5 00:18-00:24 (still running).
    assert (avail["spells"], avail["ended_spells"]) == (3, 2)
    assert avail["median_hours"] == pytest.approx(0.2)
    rented = got[("RTX 4090", "rented")]
    assert (rented["spells"], rented["ended_spells"]) == (2, 0)
