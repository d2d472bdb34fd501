import os
import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerlens.llm import packing
from offerlens.llm.jobs import TOKENIZER_FILE, read_tokenizer
from rows import documents, odd_texts, sentence


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


def texts():
    rng = random.Random(3)
    return odd_texts() + ["a <|endoftext|> b", "<|endoftext|>"] + [sentence(rng, rng.randrange(1, 900)) for _ in range(60)]


def test_sequences_hold_every_document_whole(spark, tokenizer):
    docs = documents(spark, texts())
    packed = packing.pack(packing.token_pieces(docs, tokenizer, 512), 512).cache()
    held = {r.sequence_id: struct.unpack(f"<{len(r.ids) // 4}I", r.ids) for r in packing.sequences(packed).collect()}
    assert max(map(len, held.values())) <= 512
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = {}
    for row in packed.orderBy("doc_id", "piece").collect():
        ids = held[row.sequence_id][row.offset:row.offset + row.length]
        before = pieces.setdefault(row.doc_id, [])
        assert row.start == len(before) and (row.piece == 0 or row.length == 512)
        before.extend(ids)
    assert len(pieces) == len(texts())
    for doc_id, text in enumerate(texts()):
        assert pieces[doc_id] == library.encode(text or "", add_special_tokens=False).ids + [0]
    assert sum(map(len, held.values())) == sum(map(len, pieces.values()))


@pytest.mark.parametrize("sizes", [[2048] * 5, [1] * 5000, [1025] * 7, [1000, 1048] * 40, list(range(1, 600)), [700] * 90 + [3]])
def test_as_few_sequences_as_one_by_one_best_fit(spark, sizes):
    rows = [(i // 2, i % 2, n, "x") for i, n in enumerate(sizes)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long, offset_before string")).collect()
    assert len(packed) == len(sizes)
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    gaps = []
    for size in sorted(sizes, reverse=True):
        fits = [g for g in gaps if g >= size]
        gap = min(fits) if fits else 2048
        if fits:
            gaps.remove(gap)
        gaps.append(gap - size)
    assert len(sequences) <= len(gaps)


def test_plan_places_each_piece_once():
    rng = random.Random(1)
    lengths = Counter(min(2048, int(rng.lognormvariate(5, 1.5)) + 1) for _ in range(20_000))
    claims, opened = packing.plan_rounds(lengths, 2048)
    assert Counter({n: sum(c.pieces for c in claims if c.length == n) for n in lengths}) == lengths
    words = sum(n * count for n, count in lengths.items())
    assert sum(new for _, new in opened) <= 1.01 * words / 2048 + 1


def test_no_documents_and_repeated_ids(spark, tokenizer):
    docs = documents(spark, ["one", "one", "two"])
    assert packing.pack(packing.token_pieces(docs.limit(0), tokenizer)).collect() == []
    same = packing.pack(packing.token_pieces(docs.withColumn("doc_id", F.lit(None).cast("long")), tokenizer)).collect()
    assert sorted(r.offset for r in same) == [0, 2, 4] and {r.doc_id for r in same} == {None}
    with pytest.raises(ValueError):
        packing.pack(packing.token_pieces(docs, tokenizer), 1)
