"""Archives read back what was written, and damaged ones are refused."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import zstandard
from rows import sentence

from offerlens.llm import page_archives as warc


def pages(spark):
    rng = random.Random(1)
    large = [sentence(rng, 200) + "é\r\n\r\n\x00" for _ in range(20)]
    html = [None, "", "short", "short", *large, *large[:5], *large[:2], "x" * 3_000_000]
    rows = [(i, None if i % 7 == 0 else f"http://host/{i}\nü", h, "extra") for i, h in enumerate(html)]
    return spark.createDataFrame(rows + rows[6:7], "page_id long, url string, html string, digest string"), rows


def test_round_trip(spark, tmp_path, monkeypatch):
    frame, rows = pages(spark)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    path = str(tmp_path / "warc")
    warc.write_archives(warc.with_revisits(frame), path)
    found = warc.read_archives(spark, path).collect()
    assert len(found) == len(rows) + 1
    newest = {r[2]: r[0] for r in rows}
    for r in found:
        text = rows[r.page_id][2] or ""
        data = text.encode()
        keeper = newest[text] if len(data) >= 1000 else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert r.record_type == ("response" if keeper == r.page_id else "revisit")
        assert r.refers_to == (None if keeper == r.page_id else keeper)
        assert r.payload == (data if keeper == r.page_id else None)
    name = next(f for f in os.listdir(path) if f.startswith("part-"))
    with open(f"{path}/{name}", "rb") as f, pytest.raises(warc.WarcError):
        list(warc.archive_records(f.read()[:-200]))


def test_damaged_records_are_refused():
    good = warc.warc_record(1, "u", b"payload", None)
    assert warc.parse_record(good)[0] == 1
    for bad in (good[:-1], good.replace(b"payload", b"PAYLOAD"), good.replace(b"response\r\nWARC-R", b"metadata\r\nWARC-R")):
        with pytest.raises(warc.WarcError):
            warc.parse_record(bad)
    with pytest.raises(warc.WarcError):
        list(warc.archive_records(zstandard.compress(good)))


def test_empty_table(spark, tmp_path):
    frame, _ = pages(spark)
    warc.write_archives(warc.with_revisits(frame.where("false")), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
