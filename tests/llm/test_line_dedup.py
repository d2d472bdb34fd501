"""Removed lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from rows import documents, odd_texts, sentence

from offerlens.llm import linking
from offerlens.llm.line_dedup import line_keys, remove_repeated_lines, within_edits


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line) or 1)
        line = rng.choice([line[:at] + line[at + 1:], line[:at] + "é" + line[at:], line[:at] + "é" + line[at + 1:]])
    return line


@settings(max_examples=500, deadline=None)
@given(st.text("ab", max_size=9), st.text("ab", max_size=9), st.integers(0, 3))
def test_edit_distance(a, b, most):
    assert within_edits(a, b, most) == (plain_distance(a, b) <= most)


def test_similar_lines_share_a_key():
    rng = random.Random(2)
    for _ in range(2_000):
        line = sentence(rng, 12)[:rng.randint(40, 60)]
        other = edited(rng, line, rng.randint(0, 2))
        assert set(line_keys(line, 2)) & set(line_keys(other, 2))


def test_kept_lines_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = [sentence(rng, 8) for _ in range(12)] + ["short line", "}", "All rights reserved.", "Released under the MIT License."]
    texts = [t if t is None else t[:5_000] for t in odd_texts()]
    texts += ["\n".join(edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3, 5])) for _ in range(rng.randint(0, 5)))
              for _ in range(120)]
    lines = [(i, at, x) for i, t in enumerate(texts) if t is not None for at, x in enumerate(t.split("\n"))
             if x.strip(" \t\n\v\f\r")]
    group = list(range(len(lines)))
    for i, (*_, a) in enumerate(lines):
        for j in range(i):
            b = lines[j][2]
            most = 2 if min(len(a), len(b)) >= 20 else 0
            if group[i] != group[j] and abs(len(a) - len(b)) <= most and (a == b or most and plain_distance(a, b) <= most):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    gone = {lines[i][:2] for i, g in enumerate(group) if g != i}
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    rows = remove_repeated_lines(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = texts[r.doc_id]
        left = None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (r.doc_id, at) not in gone)
        assert r.text == left
        assert r.removed_lines == sum(i == r.doc_id for i, _ in gone)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [sentence(random.Random(1), 20)])
    assert [r.removed_lines for r in remove_repeated_lines(docs.union(docs)).collect()] == [0, 0]
    assert remove_repeated_lines(docs.where("false")).count() == 0
