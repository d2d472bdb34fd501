"""Encoding by distinct words equals the library's own encoding."""

from __future__ import annotations

import random

import sentencepiece
from rows import documents, odd_texts

from offerlens.llm.jobs import encoding_digests, read_model
from offerlens.llm.piece_codec import PieceEncoder, encoded_and_decoded


def test_ids_and_text_equal_the_library(spark):
    rng = random.Random(1)
    alphabet = " ▁  ab é\n\t.,<>/s0123　 🙂東ß" + "the and tion "
    texts = odd_texts() + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(2_000)]
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = [library.encode(t or "", add_eos=True) for t in texts]
    assert PieceEncoder(model).by_word
    rows = documents(spark, texts).select("doc_id", encoded_and_decoded("text", model).alias("c")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.c.ids == expected[r.doc_id], texts[r.doc_id]
        assert r.c.decoded == library.decode(expected[r.doc_id])


def test_table_is_renewed_when_full(monkeypatch):
    from offerlens.llm import piece_codec
    encoder = PieceEncoder(read_model())
    monkeypatch.setattr(piece_codec, "TABLE_WORDS", 3)
    texts = [f"word{i} and word{i + 1}" for i in range(20)]
    found = [ids.tolist() for t in texts for ids in encoder.encode_batch([t])]
    assert found == encoder.processor.encode(texts, add_eos=True)


def test_empty_table(spark):
    assert encoding_digests(documents(spark, ["x"]).where("false"), read_model()).count() == 0
