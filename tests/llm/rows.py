"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
WORDS = "alpha beta gamma delta omega river stone cloud maple piano silver window harbour lantern".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def documents(spark, texts, sources=None):
    """One document per text, with ids from 0 and a column whose name clashes with results."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None, "other") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, repeats, unusual characters and one very long text."""
    rng = random.Random(5)
    return [None, "", "  ", "\n\t", "word", "word", "a b c", "▁x ▁▁ y", "  two  spaces ", "é ﬁ ａｂ 東京 🙂 \u0000 end",
            "tab\tand\r\nline", "</s> <s>", sentence(rng, 30_000), "x" * 50_000]
