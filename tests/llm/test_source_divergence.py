import random
import re
from collections import Counter, defaultdict

from offerlens.llm.source_divergence import LOWER, UPPER, source_divergence
from rows import WORDS, odd_texts

SCHEMA = "doc_id long, text string, lang string, source string, rank int, words string"


def plain_divergence(docs, min_docs, top):
    """Every pair and word compared one by one."""
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
        held[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    rows = set()
    for lang, in_docs in held.items():
        known = [w for w, n in in_docs.items() if n >= min_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[w] for w in known)
            return {w: 1 + 10 ** 9 * (count[w] + 2) // (total + 2 * len(known)) for w in known}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = {o: sum((p[s][w] - p[o][w]) ** 2 // (p[s][w] + p[o][w]) for w in known) for o in sources if o != s}
            terms = {w: (p[s][w] - q[w]) ** 2 // (p[s][w] + q[w]) for w in known if sources[s][w] and p[s][w] > q[w]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                rows |= {(lang, s, part, item, values[item], i + 1) for i, item in enumerate(order)}
    return rows


def test_equals_plain_comparison(spark):
    rng = random.Random(11)
    docs = [(i, " ".join(rng.choices(WORDS[:3 + i % 9] + ["ÉTÉ", "été", "Don't"], k=rng.randrange(40))),
             rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "B", "é", None, "lone" if i == 7 else "a"]), 1, "x")
            for i in range(160)]
    docs += [(i, text, "odd", f"s{i % 3}", None, None) for i, text in enumerate(odd_texts())]
    docs += [(1, "word", "few", "a", None, None), (1, "word", "few", "b", None, None)]
    got = source_divergence(spark.createDataFrame(docs, SCHEMA), min_docs=4, top_words=3).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_divergence(docs, 4, 3)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
