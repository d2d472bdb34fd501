"""The stages of corpus preparation on odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from rows import documents, odd_texts, sentence

from offerlens.llm.mixing import mixed_documents
from offerlens.llm.storage import stored


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    common = sentence(rng, 20)
    clean = ["\n".join([sentence(rng, 80), common]) for _ in range(40)]
    near = clean[0].replace(" ", "  ")
    docs = documents(spark, odd_texts() + clean + clean[:5] + [near])
    spark.createDataFrame([(i, 0) for i in range(30)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    first = len(odd_texts())
    named = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, docs, str(tmp_path)), "stage")
        named[name] = after.toPandas()
        if name != "sentencepiece encoding":
            assert after.columns == docs.columns
            docs = after
    assert len(named["toxicity"]) == len(named["line dedup"]) == first + 46
    texts = dict(zip(named["line dedup"].doc_id, named["line dedup"].text))
    assert texts[first] == clean[0] and texts[first + 1] == clean[1].split("\n")[0]
    assert texts[first + 40] == ""
    assert set(range(first, first + 40)) <= set(named["simhash near-dedup"].doc_id)
    assert not set(range(first + 41, first + 45)) & set(named["simhash near-dedup"].doc_id)
    assert set(named["sentencepiece encoding"].doc_id) <= set(named["simhash near-dedup"].doc_id)


def test_mixed_documents_repeat_and_stay_whole(spark):
    docs = documents(spark, [" a  b\nc d", "x y", "z", None, "p q r"])
    mix = spark.createDataFrame([(0, 4, 1, 2), (1, 2, 2, 0), (2, 1, 0, 0), (3, 0, 1, 0), (4, 3, 1, 1)],
                                "doc_id long, size long, copies long, part long")
    rows = mixed_documents(docs, mix).collect()
    assert Counter(r.text for r in rows) == {" a  b\nc d": 2, "x y": 2, None: 1, "p q r": 1}
