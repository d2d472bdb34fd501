"""Secret spans against a plain search.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from rows import WORDS, documents, odd_texts, sentence

from offerlens.llm.jobs import secret_report

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_spans_equal_a_plain_search(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secret = lambda n, of=letters: "".join(rng.choice(of) for _ in range(n))
    texts = odd_texts()
    for i in range(400):
        parts = [sentence(rng, 6), "🙂é", "alpha_river_stone_cloud", "getSilverWindowStone"]
        parts += [" " + rng.choice(["_", "-", ""]).join(rng.choices(WORDS, k=5)) + " " for _ in range(8)]
        parts += rng.sample([f"PassWord = '{secret(14)}'", f"api_key:{secret(8)}", f"token: secret: {secret(20)}",
                             f"AKIA{secret(16).upper()}", "AKIAAKIA", f"{secret(32, '0123456789abcdef')}",
                             f"seen {secret(40)} here", f'"secret" : "{secret(30)}"', "password==" + secret(12)], 4)
        parts += [" get" + "".join(w.title() for w in rng.choices(WORDS, k=4)) + " " for _ in range(8)]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", ""]).join(parts))
    rows = secret_report(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    found = hidden = 0
    for r in rows:
        text = texts[r.doc_id] or ""
        spans = plain_spans(text)
        listed = [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == x for _, k, _ in spans) for x in range(3))
        every = r.spans.split(",") if r.spans else []
        assert set(listed) <= set(every)
        for m in re.finditer(r"(?<=seen )\w{40}(?= here)", text):
            hidden += 1
            found += f"markov:{m.start()}:{m.end()}" in every
        assert not any(text[int(s.split(":")[1]):].startswith(("alpha_river_stone_cloud ", "getSilverWindowStone ")) for s in every)
    assert found >= 0.9 * hidden and hidden > 50


def test_empty_table(spark):
    assert secret_report(documents(spark, ["x"]).where("false")).count() == 0
