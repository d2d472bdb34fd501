"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

A linear classifier over distinct words and word beginnings is trained with the
non-negative positive-unlabelled risk: the loss of calling unlabelled text toxic
is corrected by the share of toxic texts expected in it, and the corrected part
is never driven below zero.  No text has to be known as harmless.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
STEMS = (4, 5, 6)
POSITIVE_SAMPLE = 3_000
UNLABELLED_SAMPLE = 9_000
CACHED_WORDS = 500_000
LIFT, DEVIATIONS, SEEN = 2.5, 6.0, 3
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per feature and the score offset."""

    weights: np.ndarray
    offset: float


def _word_features(word: str) -> list[int]:
    parts = [word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words of ``text`` and how densely each is used.

    The density is the square root of a feature's occurrences per hundred words.
    """
    counts = Counter(_WORD.findall((text or "").lower()))
    features = [_word_features(w) for w in counts]
    flat = np.fromiter(chain.from_iterable(features), np.int64)
    times = np.repeat(np.fromiter(counts.values(), np.int64), [len(f) for f in features])
    used, at = np.unique(flat, return_inverse=True)
    return used, np.sqrt(100 * np.bincount(at, times, len(used)) / max(1, counts.total()))


def _telling_features(flat: np.ndarray, in_positive: np.ndarray, n: int, m: int) -> np.ndarray:
    """Features clearly more frequent among the ``n`` positive than the ``m`` unlabelled texts."""
    p = np.bincount(flat[in_positive], minlength=FEATURES) / n
    u = np.bincount(flat[~in_positive], minlength=FEATURES) / m
    both = (n * p + m * u) / (n + m)
    deviation = np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / n + 1 / m))
    return (p > LIFT * u) & (p - u > DEVIATIONS * deviation) & (n * p > SEEN - 0.5)


def fit_positive_unlabelled(positive: list[tuple], unlabelled: list[tuple], prior: float,
                            steps: int = 300, rate: float = 0.05, shrink: float = 1e-3) -> ToxicityModel:
    """Train on the features (see ``text_features``) of positive and unlabelled texts.

    ``prior`` is the expected share of positives in unlabelled text.  Without
    positives every text gets a score near zero.
    """
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(FEATURES, np.float32), -10.0)
    rows = [*positive, *unlabelled]
    flat = np.concatenate([features for features, _ in rows])
    density = np.concatenate([values for _, values in rows])
    doc = np.repeat(np.arange(len(rows)), [len(features) for features, _ in rows])
    is_positive = np.arange(len(rows)) < len(positive)
    telling = _telling_features(flat, is_positive[doc], len(positive), len(unlabelled))
    doc, density, flat = (x[telling[flat]] for x in (doc, density, flat))
    used, flat = np.unique(flat, return_inverse=True)
    share = np.where(is_positive, 1 / len(positive), 1 / len(unlabelled))
    w = np.zeros(len(used) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros(len(w)), np.zeros(len(w))
    for step in range(1, steps + 1):
        score = np.bincount(doc, w[flat] * density, len(rows)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_negative = np.logaddexp(0, score) * share
        excess = as_negative[~is_positive].sum() - prior * as_negative[is_positive].sum()
        negative_part = np.where(is_positive, -prior * p, p) * share
        positive_part = np.where(is_positive, prior * (p - 1), 0) * share
        slope = positive_part + negative_part if excess >= 0 else -negative_part
        gradient = np.append(np.bincount(flat, slope[doc] * density, len(used)), slope.sum())
        gradient[:-1] += shrink * w[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, positives: int = POSITIVE_SAMPLE,
                   unlabelled: int = UNLABELLED_SAMPLE) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Learns from at most ``positives`` texts marked toxic and ``unlabelled`` texts
    drawn from all of ``docs``, both chosen by a hash of their id.  The expected
    share of toxic texts is that among all labelled ones, which must be chosen without
    regard to toxicity.  Labels that are null are
    ignored; of repeated labels the highest counts.
    """
    marked = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    known, toxic = marked.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    prior = min(max(toxic / known, 0.001), 0.9) if known else 0.001
    in_hash_order = F.xxhash64("doc_id")
    drawn = docs.select("doc_id").distinct().orderBy(in_hash_order).limit(unlabelled)
    confirmed = marked.where("toxic = 1").select("doc_id").orderBy(in_hash_order).limit(positives)

    @F.pandas_udf("features array<int>, density array<float>")
    def features_of(texts: pd.Series) -> pd.DataFrame:
        found = [text_features(t) for t in texts]
        return pd.DataFrame({"features": [f.astype(np.int32) for f, _ in found],
                             "density": [d.astype(np.float32) for _, d in found]})

    def sample(ids: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        # At most the sample size of rows, so the ids may go to every executor.
        rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
        table = rows.select(features_of("text").alias("f")).select("f.*").toArrow()
        return [(f.values.to_numpy(), d.values.to_numpy())
                for f, d in zip(table.column("features"), table.column("density"))]

    return fit_positive_unlabelled(sample(confirmed), sample(drawn), prior)


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """Score of the text column from 0 to 1; a null text scores like an empty one."""
    weights = {int(i): float(model.weights[i]) for i in np.flatnonzero(model.weights)}
    offset = model.offset

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        telling: dict[str, tuple[int, ...]] = {}

        def total(text: str | None) -> float:
            words = _WORD.findall((text or "").lower())
            hits: Counter[int] = Counter()
            for w in words:
                found = telling.get(w)
                if found is None:
                    found = telling[w] = tuple(f for f in _word_features(w) if f in weights)
                if found:
                    hits.update(found)
            return offset + sum(weights[f] * (100 * n / len(words)) ** 0.5 for f, n in sorted(hits.items()))

        for texts in batches:
            if len(telling) > CACHED_WORDS:
                telling.clear()
            sums = np.array([total(t) for t in texts], dtype=np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -700, 700))))

    return score(F.col(text))
