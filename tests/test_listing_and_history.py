"""Listing tagging and search, offer-list unwrapping and legacy import,
each checked against a plain-Python statement of its rule on the tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

import payload_rules as rules
from offerlens.plans import ingest_jobs

FOLDERS = ["sf0.01", "odd"]


def _objects(folder):
    dump = pd.read_parquet(f"{folder}/listing_dump.parquet").drop_duplicates(["dump_id", "position"])
    for r in dump.itertuples():
        try:
            obj = json.loads(r.offer)
        except ValueError:
            continue
        if isinstance(obj, dict):
            yield r, obj


def _offer_id(obj):
    v = rules.first_truthy(obj, ["id", "offer_id"])
    return (rules.as_int(v) if v is not rules.MISSING else None) or 0


@pytest.mark.parametrize("sub", FOLDERS)
def test_tag_market_states(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    expected = set()
    for r, obj in _objects(folder):
        rented = rules.as_flag(obj["rented"]) if "rented" in obj else None
        rentable = rules.as_flag(obj["rentable"]) if "rentable" in obj else None
        state = ("rented" if rented == 1 else "available" if rented == 0 and rentable == 1
                 else "unavailable" if rented == 0 and rentable == 0 else None)
        if state:
            expected.add((r.dump_id, r.position, _offer_id(obj), state))
    got = {tuple(x) for x in ingest_jobs.run_tag_market_states(spark, folder).collect()}
    assert got == expected and expected


@pytest.mark.parametrize("sub", FOLDERS)
def test_search_offers(spark, data_root, sub):
    folder = os.path.join(data_root, sub)

    def same(v, want):
        return type(v) is type(want) and v == want

    expected = set()
    for r, obj in _objects(folder):
        ok = same(obj.get("external", False), False) and same(obj.get("type", "on-demand"), "on-demand")
        ok = ok and same(obj.get("gpu_name", rules.MISSING), "RTX 4090")
        if ok:
            expected.add((r.dump_id, r.position, _offer_id(obj)))
    got = {tuple(x) for x in ingest_jobs.run_search_offers(spark, folder).collect()}
    assert got == expected and expected


@pytest.mark.parametrize("sub", FOLDERS)
def test_unwrap_offers(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    resp = pd.read_parquet(f"{folder}/poll_responses.parquet").drop_duplicates(["file_name", "line"])

    def element_type(e):
        return ("null" if e is None else "boolean" if isinstance(e, bool) else
                "number" if isinstance(e, (int, float)) else "string" if isinstance(e, str) else
                "array" if isinstance(e, list) else "object")

    expected = set()
    for r in resp.itertuples():
        key, lst, reason = rules.offer_list(r.body)
        for pos, e in enumerate(lst or []):
            expected.add((r.file_name, r.line, pos, key, element_type(e)))
    got = {tuple(x) for x in ingest_jobs.run_unwrap_offers(spark, folder).collect()}
    assert got == expected


ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$")


def _parse(text):
    m = ISO.match(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, _, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


@pytest.mark.parametrize("sub", FOLDERS)
def test_import_legacy_history(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    legacy = pd.read_parquet(f"{folder}/legacy_export.parquet")
    parsed = [_parse(t) for t in legacy["ts"]]
    expected = sorted((p, o) for p, o in zip(parsed, legacy["offer_id"]) if p is not None)
    got_rows = ingest_jobs.run_import_legacy_history(spark, folder).collect()
    got = sorted((r["ts"], r["offer_id"]) for r in got_rows)
    assert got == expected
    assert all(r["verified"] is None and r["availability_state"] is None for r in got_rows)
