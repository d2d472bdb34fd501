"""Toxicity scores on held-out texts and odd rows."""

from __future__ import annotations

import random

import pytest
from rows import documents, odd_texts, sentence

from offerlens.llm.jobs import run_toxicity_scores
from offerlens.llm.toxicity import toxicity_score, train_toxicity


def test_separates_made_up_insults_and_scores_odd_rows(spark):
    rng = random.Random(7)
    texts, toxic = odd_texts(), [0] * len(odd_texts())
    for i in range(600):
        words = sentence(rng, 60).split()
        if i % 6 == 0:  # Invented insults, standing in for toxic text.
            words[::12] = [rng.choice(["grubbler", "snodwit", "muckhead"]) + rng.choice(["", "s", "ly"]) for _ in words[::12]]
        texts.append(" ".join(words))
        toxic.append(int(i % 6 == 0))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t if i % 5 else None) for i, t in enumerate(toxic) if i % 7 < 4] * 2,
                                   "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    rows = docs.select("doc_id", toxicity_score("text", model).alias("score")).collect()
    assert len(rows) == len(texts)
    right = sum((r.score >= 0.5) == bool(toxic[r.doc_id]) for r in rows)
    assert right >= 0.97 * len(rows)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_without_positives_nothing_is_toxic(spark, labels):
    docs = documents(spark, ["one text", "another", None])
    model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert docs.where(toxicity_score("text", model) >= 0.5).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = run_toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) / len(toxic) > 0.85
    assert sum(clean) / len(clean) < 0.03
