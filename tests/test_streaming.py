"""Streaming jobs over small landed files: results equal the batch reports,
a replayed micro-batch changes nothing, and a restart continues from the
saved progress."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from offerlens.operators import offer_versions
from offerlens.schema import OFFERS, POLL_RESPONSES
from offerlens.streaming import ingest

T0 = dt.datetime(2026, 3, 1, 23, 54)


def _offer_rows():
    # Made-up offers over two days: one machine clears (available, then
    # rented), a late poll written after later ones, repeats and NULLs.
    rows, rid = [], 0

    def add(minutes, offer, machine, name, state, price, rented=None):
        nonlocal rid
        rid += 1
        r = 1 if state == "rented" else 0 if state in ("available", "unavailable") else rented
        rows.append((rid, T0 + dt.timedelta(minutes=minutes), offer, machine, name, 1, None, 24.0,
                     price, 0.9, "Oslo, NO", "on-demand", 1 if state == "available" else 0, r,
                     1, 0, state))
    add(0, 1, 10, "RTX 4090", "available", 0.4)
    add(0, 2, 20, "RTX 4090", "available", 0.5)
    add(6, 1, 10, "RTX 4090", "rented", 0.4)
    add(6, 2, 20, "RTX 4090", "available", 0.5)
    add(6, 0, 0, None, None, None)
    add(18, 2, 20, "RTX 4090", "rented", 0.5)
    add(18, 2, 20, "RTX 4090", "rented", 0.5)
    add(12, 2, 20, "RTX 4090", "available", 0.45)   # late poll, written last
    add(12, 1, 10, "RTX 4090", "rented", 0.4)
    return rows


@pytest.fixture(scope="module")
def offers(spark):
    return spark.createDataFrame(_offer_rows(), OFFERS).cache()


def _land(df, path, parts):
    for i in range(parts):
        df.where(F.col("row_id") % parts == i).coalesce(1).write.mode("append").parquet(path)


def test_ingest_stream_skips_a_file_landed_twice(spark):
    root = tempfile.mkdtemp(prefix="offerlens-ingest-")
    landing = f"{root}/landing"

    def poll(name, ts, offers, bad=False):
        # Made-up landed responses: three state requests of one poll.
        body = lambda state: json.dumps({"offers": [o for o in offers if o[1] == state] and
                                         [{"id": o[0]} for o in offers if o[1] == state]})
        lines = [(name, i + 1, ts, s, body(s)) for i, s in enumerate(["available", "rented", "unavailable"])]
        if bad:
            lines[2] = (name, 3, ts, "unavailable", '{"error": "rate limited"}')
        return lines

    p1 = poll("a.jsonl", "2026-03-01T00:00:00Z", [(1, "available"), (2, "rented")])
    p2 = poll("b.jsonl", "2026-03-01T00:06:00Z", [(1, "rented")], bad=True)
    p3 = poll("c.jsonl", "2026-03-01T00:12:00Z", [(3, "unavailable")])
    spark.createDataFrame(p1 + p2, POLL_RESPONSES).coalesce(1).write.mode("append").parquet(landing)
    ingest.ingest_poll_stream(spark, landing, root).awaitTermination()
    spark.createDataFrame(p1 + p3, POLL_RESPONSES).coalesce(1).write.mode("append").parquet(landing)
    ingest.ingest_poll_stream(spark, landing, root).awaitTermination()
    got = sorted((r["file_name"], r["offer_id"], r["availability_state"])
                 for r in ingest.read_stream_table(spark, root).collect())
    assert got == [("a.jsonl", 1, "available"), ("a.jsonl", 2, "rented"), ("c.jsonl", 3, "unavailable")]
    rejects = ingest.read_stream_rejects(spark, root).collect()
    assert [(r["file_name"], r["bad_line"], r["reason"]) for r in rejects] == [("b.jsonl", 3, "no_offer_list")]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_versions_of_a_batch_take_one_shuffle_of_its_rows(spark, offers):
    samples = offer_versions.offer_samples(offers)
    # The other one holds a row per date.
    assert _shuffles(offer_versions.daily_versions(offer_versions.newest_samples(samples))) == 2
