"""Removed passages against a plain search of all windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts, sentence

from offerlens.llm import passages as module
from offerlens.llm.passages import remove_repeated_passages


def plain_kept(texts, length):
    seen, out = set(), []
    for t in texts:
        data = (t or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                removed[i:i + length] = b"\x01" * length
            seen.add(window)
        out.append((bytes(b for b, r in zip(data, removed) if not r), sum(1 for x in bytes(removed).split(b"\x00") if x)))
    return out


@pytest.mark.parametrize("length", [100, 40])
@pytest.mark.parametrize("batch, together", [("10000", 1 << 18), ("7", 1 << 18), ("10000", 200), ("7", 0)])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, length, batch, together):
    monkeypatch.setattr(module, "WINDOWS_TOGETHER", together)
    rng = random.Random(length)
    passages = [sentence(rng, n) for n in (12, 14, 20, 60)] + ["é" * 70, "ab" * 200, "x" * 99, "y" * 100]
    texts = [t if t is None else t[:20_000] for t in odd_texts()]
    for _ in range(150):
        parts = [sentence(rng, rng.randint(0, 10)) for _ in range(3)] + rng.choices(passages, k=2)
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    texts += texts[20:30]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = remove_repeated_passages(documents(spark, texts), length).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len(texts)
    expected = plain_kept(texts, length)
    for r in rows:
        assert (bytes(r.kept), r.n_spans) == expected[r.doc_id], r.doc_id
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())


def test_windows_around_a_common_passage_are_shared_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(module, "WINDOWS_TOGETHER", 1_000, raising=False)
    rng = random.Random(4)
    common = sentence(rng, 40)
    texts = [f"{sentence(rng, 20)} {common} {sentence(rng, 20)}" for _ in range(300)]
    docs, together = documents(spark, texts), []
    deal = type(docs).repartition

    def measured(self, *keys):
        if "bytes" in self.columns and "content" not in self.columns:
            windows = self.groupBy(*keys).agg(F.sum(F.length("bytes") - 99).alias("n"))
            together.append(windows.agg(F.max("n")).first()[0] or 0)
        return deal(self, *keys)

    monkeypatch.setattr(type(docs), "repartition", measured)
    rows = remove_repeated_passages(docs).collect()
    assert len(together) == 1 and together[0] <= 1_000
    expected = plain_kept(texts, 100)
    assert all((bytes(r.kept), r.n_spans) == expected[r.doc_id] for r in rows)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["z" * 30 + sentence(random.Random(1), 40)])
    assert [r.n_spans for r in remove_repeated_passages(docs.union(docs)).collect()] == [0, 0]
    assert remove_repeated_passages(docs.where("false")).count() == 0
