"""Near-duplicate documents by 64-bit SimHash and Golay-code keys.

Similar texts get fingerprints that differ in few bits.  To find them without
comparing all pairs, two 23-bit segments of a fingerprint are decoded to the
codewords of the perfect binary Golay code within four bits, at most six per
segment.  Two segments that differ in at most two bits always share such a
codeword.  Four errors over the segments leave at most two in each, or three
or more in one and at most one elsewhere; a family of keys covers each case, so
every pair within four bits meets under some key and is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.components import connected_components
from offerlens.llm.linking import links_by_key
from offerlens.llm.storage import stored

MAX_BITS = 4
HASH_SEED = 42
SEGMENT_BITS = 23
# Generator polynomial of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
_SET_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number.

    Letters A-Z are lower-cased and words are separated by ASCII white space.  A
    text with fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:max(1, len(words) - shingle_words + 1)], ends[min(len(words), shingle_words) - 1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    at_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(at_byte.ravel(), minlength=2048).reshape(8, 256) @ _SET_BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: str, shingle_words: int) -> Column:
    """Fingerprint of a text column; see ``text_fingerprint``."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return fingerprint(F.col(text))


class GolayCode:
    """Codewords near any 23-bit segment, found through its syndrome."""

    def __init__(self):
        self._low = self._remainders(np.arange(1 << 12))
        self._high = self._remainders(np.arange(1 << 11) << 12)
        errors = np.array([sum(1 << i for i in bits) for n in range(5)
                           for bits in combinations(range(SEGMENT_BITS), n)])
        syndromes = self._remainders(errors)
        order = np.argsort(syndromes, kind="stable")
        starts = np.searchsorted(syndromes[order], np.arange(1 << 11))
        counts = np.diff(np.append(starts, len(order)))
        slot = np.minimum(np.arange(counts.max()), counts[:, None] - 1)
        self.errors = errors[order][starts[:, None] + slot]
        self.used = np.arange(counts.max()) < counts[:, None]

    @staticmethod
    def _remainders(words: np.ndarray) -> np.ndarray:
        rest = words.copy()
        for shift in range(SEGMENT_BITS - 12, -1, -1):
            rest ^= np.where((rest >> (shift + 11)) & 1, GENERATOR << shift, 0)
        return rest

    def near(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the codewords within four bits, one row per segment, and which are used."""
        syndrome = self._low[segments & 0xFFF] ^ self._high[segments >> 12]
        return (segments[:, None] ^ self.errors[syndrome]) >> 11, self.used[syndrome]


def fingerprint_keys(fingerprints: np.ndarray, code: GolayCode) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` arrays such that fingerprints within four bits share a key."""
    bits = fingerprints.view(np.uint64)
    first, second = ((bits >> np.uint64(s) & np.uint64(0x7FFFFF)).astype(np.int64) for s in (0, SEGMENT_BITS))
    rest = (bits >> np.uint64(2 * SEGMENT_BITS)).astype(np.int64)
    (near_first, used_first), (near_second, used_second) = code.near(first), code.near(second)
    rows, keys = [], []

    def add(family: int, values: np.ndarray, used: np.ndarray) -> None:
        row, slot = np.nonzero(used)
        rows.append(row)
        keys.append(values[row, slot] | family << 40)

    both = (near_first[:, :, None] << 12 | near_second[:, None, :]).reshape(len(bits), -1)
    add(0, both, (used_first[:, :, None] & used_second[:, None, :]).reshape(len(bits), -1))
    always = np.ones((len(bits), 1), dtype=bool)
    for family, exact, near, used in ((1, second, near_second, used_second), (3, first, near_first, used_first)):
        add(family, exact[:, None], always)
        add(family + 1, rest[:, None] << 12 | near, used)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = GolayCode()
    for batch in batches:
        values = batch.column(0).to_numpy()
        row, key = fingerprint_keys(values, code)
        item = pa.array(values[row])
        yield pa.RecordBatch.from_arrays([pa.array(key), item, item], names=["key", "id", "item"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Group the documents whose fingerprints link at ``max_bits`` or fewer bits.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are not
    read): ``doc_id``, ``fingerprint`` (64-bit number) and ``component_id``, the
    smallest id that links reach.  Texts that are null, empty or without words have
    fingerprint 0 and are linked like any other.  Rows that repeat an id are all
    returned; a null id is in a group but never names it unless the group has no other.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    prints = stored(docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits

    keys = distinct.select("fingerprint").mapInArrow(_keyed, "key long, id long, item long")
    classes = connected_components(links_by_key(keys, "<i8", close), "a", "b")
    classed = distinct.join(classes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = classed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id names their group in ``groups`` (see ``near_duplicates``).

    Of rows that repeat an id one stays.  Rows with a null id cannot be told apart and stay.
    """
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (docs.join(others, "doc_id", "left_anti").withColumn("_unnamed", unnamed)
            .dropDuplicates(["doc_id", "_unnamed"]).select(*docs.columns))
