"""Source mixes: targets, budgets and repeatable draws."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rows import documents, sentence

from offerlens.llm.jobs import sized_documents
from offerlens.llm import mixing
from offerlens.llm.mixing import mix_sources, source_targets, word_count


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else level * weight[s]
        if not over:
            break
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 100}, {"a": 1, "b": 1000, "c": 10, "d": 5}, {"a": 0, "b": 7}, {"a": 0},
    {f"s{i}": (i * 37) % 91 for i in range(40)}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(frame).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_fills_budgets_and_repeats(spark):
    import random
    rng = random.Random(4)
    texts = [sentence(rng, rng.choice([3, 20, 200])) for _ in range(400)] + [None, "", " "]
    sources = [rng.choice(["a", "b", "b", "b", "c", None]) for _ in texts]
    sized = sized_documents(documents(spark, texts, sources))
    rows = mix_sources(sized).collect()
    assert len(rows) == len(texts)
    taken, target = defaultdict(int), {}
    for r in rows:
        words = r.copies * r.size + r.part
        assert words <= 3 * r.size
        taken[sources[r.doc_id]] += words
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(rows) == sorted(mix_sources(sized.repartition(7)).collect())


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"),
                                    F.lit(10).cast("long").alias("size"), F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("quality"))
    rows = mix_sources(docs, weights=(1.0, 3.0)).where("source_size > target and copies = 1").collect()
    good = sum(r.doc_id % 2 == 0 for r in rows)
    assert 0.6 < good / len(rows) < 0.9


def test_no_slice_fills_up_at_any_quality(spark):
    keys = spark.range(50_000).crossJoin(spark.createDataFrame([(0.05,), (0.3,), (1.0,)], "quality double")).select(
        "quality", (-F.log((F.col("id") + 0.5) / 50_000) / F.col("quality")).alias("key"))
    largest = keys.groupBy("quality", mixing.key_slice("key")).count().agg(F.max("count")).first()[0]
    assert largest < 50


def test_mixed_texts_are_whole(spark):
    docs = documents(spark, ["a b c d", "e f g h", "i j", None, "k l"])
    docs = docs.union(docs.where("doc_id = 4"))
    mix = spark.createDataFrame([(0, 4, 2, 1), (1, 4, 0, 2), (2, 2, 0, 0), (3, 0, 1, 0), (4, 2, 1, 0), (4, 2, 0, 0)],
                                "doc_id long, size long, copies long, part long")
    found = mixing.mixed_documents(docs, mix)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [
        (0, "a b c d"), (0, "a b c d"), (1, "e f g h"), (3, None), (4, "k l"), (4, "k l")]


def test_word_count(spark):
    texts = [None, "", " \t", "a", " a\nb\x0bc ", "a b c"]
    found = documents(spark, texts).select("doc_id", word_count("text").alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == dict(enumerate([0, 0, 0, 1, 3, 2]))


def test_empty_table(spark):
    assert mix_sources(sized_documents(documents(spark, ["x"]).where("false"))).count() == 0
