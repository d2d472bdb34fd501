"""Reports for bidders, segment arguments and listing checks.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from offerlens.operators import bidding, intervals, listing, snapshots
from offerlens.schema import OFFERS
from offerlens.sources import offers_in

POLLS = [dt.datetime(2025, 1, 1, 0, m) for m in (0, 6, 12)]


def offer_rows(spark, rows):
    filled = [{"row_id": i, "machine_id": 1, "num_gpus": 1, "gpu_name": "A"} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in OFFERS.fields) for r in filled], OFFERS)


@pytest.mark.parametrize("part", [{"tier": "verified"}, {"gpu_name": "RTX 4090"}, {"num_gpus": 2},
                                  {"tier": "all", "gpu_name": "RTX 4090", "num_gpus": 1}])
def test_part_of_the_bid_guide_equals_its_rows(spark, sf0001, part):
    offers = offers_in(spark, sf0001)
    whole = bidding.bid_guide(offers)
    for column, value in part.items():
        whole = whole.where(F.col(column) == value)
    expected = sorted(map(str, whole.collect()))
    assert expected and sorted(map(str, bidding.bid_guide(offers, **part).collect())) == expected


@pytest.mark.parametrize("report", [intervals.offer_occupancy, intervals.device_occupancy, intervals.machine_occupancy])
def test_reversed_dates_are_an_error(spark, report):
    offers = offer_rows(spark, [{"ts": POLLS[0], "offer_id": 1}])
    with pytest.raises(ValueError):
        report(offers, since=dt.date(2025, 1, 2), until=dt.date(2025, 1, 1))


def test_tier_views(spark):
    flags = [(1, 0), (0, 0), (1, 1), (None, None)]
    snapshots.create_tier_views(offer_rows(spark, [
        {"ts": POLLS[0], "offer_id": i, "verified": v, "deverified": d} for i, (v, d) in enumerate(flags)]))
    for view, offer in (("offers_verified", 0), ("offers_unverified", 1), ("offers_deverified", 2)):
        assert [r.offer_id for r in spark.sql(f"SELECT offer_id FROM {view}").collect()] == [offer]


def dump_rows(spark, *offers):
    return spark.createDataFrame([(7, POLLS[1] + dt.timedelta(minutes=1), i, json.dumps(o)) for i, o in enumerate(offers)],
                                 "dump_id long, dump_ts timestamp, position int, offer string")


def test_conditions_apply_to_the_default_of_a_missing_field(spark):
    dump = dump_rows(spark, {"id": 1}, {"id": 2, "type": "bid"})
    found = listing.search_offers(dump, {"type": {"like": "on-%"}}).collect()
    assert [r.offer_id for r in found] == [1]
    assert listing.search_offers(dump, {"external": {"neq": True}}).count() == 2


def test_listings_are_compared_with_the_poll_before(spark):
    offers = offer_rows(spark, [
        {"ts": POLLS[0], "offer_id": 9, "availability_state": "rented"},
        *({"ts": POLLS[1], "offer_id": i, "availability_state": s}
          for i, s in ((0, "rented"), (1, "available"), (2, "rented"), (3, "rented"), (4, None))),
        {"ts": POLLS[2], "offer_id": 8, "availability_state": "rented"}])
    free, taken = {"rented": False, "rentable": True}, {"rented": True, "rentable": False}
    dump = dump_rows(spark, {"id": 1} | free, {"id": 2} | free, {"id": 4} | taken, {"id": 5} | taken, {"rented": True})
    got = {r.offer_id: (r.difference, r.listing_states, r.poll_states)
           for r in listing.reconcile_listings(dump, offers).collect()}
    assert got == {2: ("state differs", "available", "rented"), 3: ("not in listing", None, "rented"),
                   5: ("not in poll", "rented", None)}
