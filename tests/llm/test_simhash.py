"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from rows import documents, odd_texts, sentence

from offerlens.llm import linking
from offerlens.llm.simhash import GolayCode, fingerprint_keys, near_duplicates


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_segments_within_two_bits_share_a_codeword():
    code, rng = GolayCode(), np.random.default_rng(1)
    a = rng.integers(0, 1 << 23, 5_000)
    i, j = rng.integers(0, 23, (2, 5_000))
    b = a ^ (1 << i) ^ np.where(i == j, 0, 1 << j)
    (near_a, used_a), (near_b, used_b) = code.near(a), code.near(b)
    assert near_a.shape[1] == 6
    assert all(set(x[u]) & set(y[v]) for x, u, y, v in zip(near_a, used_a, near_b, used_b))


def test_every_pair_within_four_bits_shares_a_key():
    rng, code = random.Random(2), GolayCode()
    pairs = []
    for _ in range(3_000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            b ^= 1 << bit
        pairs.append((a, b))
    keys = [{} for _ in range(2)]
    for side in range(2):
        row, key = fingerprint_keys(np.array([p[side] for p in pairs], dtype=np.uint64).view(np.int64), code)
        for r, k in zip(row.tolist(), key.tolist()):
            keys[side].setdefault(r, set()).add(k)
    assert all(keys[0][i] & keys[1][i] for i in range(len(pairs)))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = sentence(rng, 300).split()
    texts = odd_texts()
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "CHANGED" + str(rng.randrange(9))
        texts.append(" ".join(copy))
    texts += [sentence(rng, rng.randint(1, 60)) for _ in range(100)]
    prints = [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(linking, "BLOCK_ROWS", 8)
    found = near_duplicates(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(plain_groups(prints)))


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["x"]).where("false")).count() == 0


def test_rows_that_repeat_an_id_are_all_returned(spark):
    docs = documents(spark, ["same text here again", "other words"])
    assert near_duplicates(docs.union(docs)).count() == 4
