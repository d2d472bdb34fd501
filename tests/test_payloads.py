"""Normalization of raw offers and response envelopes: hand-worked cases
and a cross-check of the Spark job against the plain-Python rules."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

import payload_rules as rules
from offerlens.operators.normalize import normalize_offers
from offerlens.plans import ingest_jobs

# Made-up raw offers, one rule case each.
PAYLOADS = [
    ({}, None, {"offer_id": 0, "machine_id": 0, "num_gpus": 1, "gpu_frac": 1.0, "verified": 0,
                "deverified": 0, "availability_state": "unknown", "gpu_name": None,
                "dph_total_usd": None, "rentable": None, "rented": None}),
    ({"id": 0, "offer_id": "7"}, None, {"offer_id": 7}),
    ({"id": "x", "offer_id": 7}, None, {"offer_id": 0}),
    ({"num_gpus": 0}, None, {"num_gpus": 1}),
    ({"num_gpus": "0"}, None, {"num_gpus": 0}),
    ({"num_gpus": 2.9}, None, {"num_gpus": 2}),
    ({"num_gpus": "2.9"}, None, {"num_gpus": 0}),
    ({"gpu_frac": 0}, None, {"gpu_frac": 1.0}),
    ({"gpu_frac": "x"}, None, {"gpu_frac": None}),
    ({"dph_total": 0}, None, {"dph_total_usd": None}),
    ({"usd_per_hour": 0}, None, {"dph_total_usd": 0.0}),
    ({"dph_total": "n/a", "usd_per_hour": 2}, None, {"dph_total_usd": None}),
    ({"gpu_ram": 200}, None, {"gpu_total_ram_gb": 200.0}),
    ({"gpu_ram": 24576}, None, {"gpu_total_ram_gb": 24.0}),
    ({"gpu_ram": 1000000}, None, {"gpu_total_ram_gb": 976.5625}),
    ({"gpu_mem": 25769803776}, None, {"gpu_total_ram_gb": 24.0}),
    ({"gpu_total_ram_gb": 640}, None, {"gpu_total_ram_gb": 0.625}),
    ({"gpu_total_ram": "x", "gpu_ram": 0, "gpu_mem": 8}, None, {"gpu_total_ram_gb": 0.0}),
    ({"type": "", "interruptible": False, "preemptible": True}, None, {"type": "interruptible"}),
    ({"interruptible": 1}, None, {"type": None}),
    ({"preemptible": False}, None, {"type": "on-demand"}),
    ({"city": "Oslo", "country_code": "NO"}, None, {"geolocation": "Oslo, NO"}),
    ({"city": "Oslo", "country": "Norway"}, None, {"geolocation": "Norway"}),
    ({"rentable": " ON "}, None, {"rentable": 1}),
    ({"rentable": 0.5}, None, {"rentable": 0}),
    ({"rentable": -1}, None, {"rentable": 1}),
    ({"rentable": "2"}, None, {"rentable": None}),
    ({"rented": True}, "available", {"rented": 0, "availability_state": "available"}),
    ({"rented": True}, " Rented ", {"rented": 1, "availability_state": "rented"}),
    ({"rentable": True}, None, {"availability_state": "unknown"}),
    ({"rentable": True, "rented": "no"}, None, {"availability_state": "available"}),
    ({"verified": False, "is_verified": True}, None, {"verified": 0}),
    ({"verified": None, "is_verified": "yes"}, None, {"verified": 1}),
    ({"verified": True, "verification": "unverified"}, None, {"verified": 1}),
    ({"verification": " Verified ", "is_vm_deverified": True}, None, {"verified": 1, "deverified": 1}),
    ({"verified": 1, "verification": "DEVERIFIED"}, None, {"verified": 0, "deverified": 1}),
    ({"id": " 1_000 ", "machine": 3.7, "gpu_name": 4090}, None,
     {"offer_id": 1000, "machine_id": 3, "gpu_name": "4090"}),
    ({"gpu": ""}, None, {"gpu_name": ""}),
    ({"gpu_name": " RTX 4090 "}, None, {"gpu_name": " RTX 4090 "}),
]


@pytest.fixture(scope="module")
def normalized(spark):
    rows = [(i, json.dumps(p), s) for i, (p, s, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "i int, offer_text string, source_state string")
    df = df.withColumn("offer", F.parse_json("offer_text"))
    out = normalize_offers(df, "offer", "source_state", keep=["i"]).toPandas()
    return {r["i"]: r for r in out.to_dict("records")}


def _same(a, b):
    if b is None:
        return a is None or (isinstance(a, float) and math.isnan(a))
    if isinstance(b, float):
        return a is not None and math.isclose(float(a), b)
    return a == b


@pytest.mark.parametrize("idx", range(len(PAYLOADS)))
def test_payload_case(normalized, idx):
    payload, state, expected = PAYLOADS[idx]
    row = normalized[idx]
    for col, value in expected.items():
        assert _same(row[col], value), f"{payload} {col}: {row[col]!r} != {value!r}"


@pytest.mark.parametrize("idx", range(len(PAYLOADS)))
def test_payload_case_matches_plain_rules(normalized, idx):
    payload, state, _ = PAYLOADS[idx]
    expected = rules.normalize(payload, state)
    row = normalized[idx]
    for col, value in expected.items():
        assert _same(row[col], value), f"{payload} {col}: {row[col]!r} != {value!r}"


# Made-up response bodies, one envelope case each.
ENVELOPES = [
    ('{"offers": [{"id": 1}]}', "offers", None, 1),
    ('{"offers": [], "matches": [{"id": 2}]}', "matches", None, 1),
    ('{"offers": []}', "offers", None, 0),
    ('{"z": [{"id": 3}], "a": [{"id": 4}]}', "z", None, 1),
    ('{"data": {"x": 1}, "b": [{"id": 5}], "result": [{"id": 6}]}', "b", None, 1),
    ('{"ok": true}', None, "no_offer_list", None),
    ('[{"id": 1}]', None, "not_an_object", None),
    ("not json", None, "invalid_json", None),
    ('{"offers": [1, {"id": 2}]}', "offers", "non_object_offer", 2),
    ('{"result": 0, "items": [{"id": 9}]}', "items", None, 1),
]


def _plain_ingest(folder):
    resp = pd.read_parquet(f"{folder}/poll_responses.parquet").drop_duplicates(["file_name", "line"])
    verdict = {}
    for r in resp.itertuples():
        key, lst, reason = rules.offer_list(r.body)
        verdict.setdefault(r.file_name, []).append((r.line, reason))
    bad = {f for f, v in verdict.items() if any(reason for _, reason in v)}
    out = []
    for r in resp.itertuples():
        if r.file_name in bad:
            continue
        _, lst, _ = rules.offer_list(r.body)
        for pos, obj in enumerate(lst):
            row = rules.normalize(obj, r.source_state)
            row.update(file_name=r.file_name, line=r.line, position=pos)
            out.append(row)
    return pd.DataFrame(out), bad


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_ingest_matches_plain_rules(spark, data_root, sub):
    import os
    folder = os.path.join(data_root, sub)
    expected, bad = _plain_ingest(folder)
    actual = ingest_jobs.run_ingest_landed_polls(spark, folder).toPandas()
    assert len(actual) == len(expected)
    key = ["file_name", "line", "position"]
    merged = actual.merge(expected, on=key, suffixes=("", "_exp"))
    assert len(merged) == len(expected)
    for col in [c for c in expected.columns if c not in key]:
        for a, b in zip(merged[col], merged[col + "_exp"]):
            b = None if (b is None or (isinstance(b, float) and math.isnan(b))) else b
            assert _same(a if not (isinstance(a, float) and math.isnan(a)) else None, b), col
    rejected = ingest_jobs.run_rejected_polls(spark, folder).toPandas()
    assert set(rejected["file_name"]) == bad
