"""Unusual values that reports and ingestion must handle.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from offerlens.functions.numeric import exact_mean
from offerlens.functions.timestamps import parse_iso_ts
from offerlens.operators import lifecycle
from offerlens.schema import OFFERS
from offerlens.sources.tables import read_landed_jsonl


def offer_rows(spark, rows):
    names = [f.name for f in OFFERS.fields]
    filled = [{"row_id": i, "machine_id": 1, "num_gpus": 1, "gpu_name": "A"} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], OFFERS)


def test_unrelated_offers_under_id_0_make_no_spells_or_cuts(spark):
    polls = [dt.datetime(2025, 1, 1, 0, m) for m in (0, 6, 12)]
    own = [{"ts": t, "offer_id": 5, "dph_total_usd": p, "availability_state": "available"}
           for t, p in zip(polls, (2.0, 1.0, 1.0))]
    others = [{"ts": t, "offer_id": 0, "dph_total_usd": p, "availability_state": s}
              for t, p, s in zip(polls, (9.0, 3.0, 1.0), ("available", "available", "rented"))]
    for report in (lifecycle.state_durations, lifecycle.price_cuts):
        alone = report(offer_rows(spark, own)).collect()
        assert len(alone) == 1
        assert report(offer_rows(spark, own + others)).collect() == alone


def test_mean_leaves_out_nan(spark):
    prices = spark.createDataFrame([(math.nan,), (2.0,), (None,)], "p double")
    assert prices.select(exact_mean("p")).first()[0] == 2.0


@pytest.mark.parametrize("text,valid", [("2025-01-01T12:00:59Z", True), ("2025-01-01T12:00:60Z", False),
                                        ("2025-01-01\n", False), ("2025-01-01", True)])
def test_impossible_times_give_null(spark, text, valid):
    assert (spark.createDataFrame([(text,)], "t string").select(parse_iso_ts("t")).first()[0] is not None) == valid


def test_landed_lines_of_unknown_states_keep_apart(spark, tmp_path):
    (tmp_path / "poll.jsonl").write_text("".join(
        f'{{"ts": "2025-01-01T00:00:00Z", "source_state": "{s}", "body": "[]"}}\n' for s in ("odd", "other", "rented")))
    assert read_landed_jsonl(spark, str(tmp_path)).select("line").distinct().count() == 3
