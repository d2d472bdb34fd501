"""Exact inner-product search over a bit-sliced index.

Vectors are quantised to whole numbers.  The index stores, for a block of vectors
and each component, one bitmap per binary digit.  A query adds the slices of every
component, shifted by the digits of its own weight, with bitmap arithmetic; the sum
is again a set of slices.  The best rows are then read off from the most significant
slice downward.  Rows that stay equal to the last slice are ties and are taken in the
order of their ids, so results are exact.

Vectors with components too large for 64-bit sums stay outside the bitmaps and are
scored with integers of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import stored
from offerlens.llm.vectors import is_complete

SCALE = 256
BLOCK_COMPONENTS = 1 << 21
QUERY_COMPONENTS = 1 << 15
LARGEST_LONG = (1 << 63) - 1


def quantised(vectors: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` of every component, computed in double precision."""
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)


def is_wide(vector: np.ndarray) -> bool:
    """Whether sums of products with such components may exceed 64-bit numbers."""
    return bool(np.abs(vector).max() >= 2.0 ** ((59 - len(vector).bit_length()) // 2) / SCALE)


def exact_integers(vector: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` of every component as integers of any size."""
    whole = [int(x) * SCALE if abs(x) >= 1 << 53 else math.floor(x * SCALE) for x in vector.tolist()]
    return np.array(whole, dtype=object)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to smaller ids."""
    order = np.lexsort([ids, ~scores])[:k]
    return ids[order], scores[order]


def integer_scores(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integers of any size, as the nearest 64-bit numbers."""
    return np.array([max(~LARGEST_LONG, min(LARGEST_LONG, int(x))) for x in rows @ query], dtype=np.int64)


class SlicedBlock:
    """Bitmaps of one block: ``slices[component, digit]`` over rows in id order."""

    def __init__(self, ids: np.ndarray, slices: np.ndarray, lowest: int):
        self.ids, self.slices, self.lowest = ids, slices, lowest

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray) -> SlicedBlock:
        order = np.argsort(ids, kind="stable")
        lowest = int(values.min(initial=0))
        digits = max(1, int(values.max(initial=0) - lowest).bit_length())
        words = -(-len(ids) // 64)
        raised = (values[order] - lowest).T
        slices = np.zeros((raised.shape[0], digits, words * 8), dtype=np.uint8)
        for digit in range(digits):
            packed = np.packbits((raised >> digit & 1).astype(np.uint8), axis=1, bitorder="little")
            slices[:, digit, :packed.shape[1]] = packed
        return cls(ids[order], slices.view(np.uint64), lowest)

    def values(self) -> np.ndarray:
        """The quantised vectors, one row each."""
        bits = np.unpackbits(self.slices.view(np.uint8), axis=2, count=len(self.ids), bitorder="little")
        return sum(bits[:, digit].T.astype(np.int64) << digit for digit in range(bits.shape[1])) + self.lowest

    def _scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of each row's score, and what to add to the number they spell."""
        digits = self.slices.shape[1]
        top = (1 << digits) - 1
        largest = int(np.abs(query).sum()) * top
        width = max(1, largest.bit_length())
        total = np.zeros((width, self.slices.shape[2]), dtype=np.uint64)
        carry, both, sliced = (np.empty(total.shape[1], dtype=np.uint64) for _ in range(3))
        offset = int(query.sum()) * self.lowest
        for component, weight in enumerate(query.tolist()):
            if weight < 0:  # -w * x = w * (top - x) - w * top, and top - x flips every digit.
                offset += weight * top
            for shift in range(abs(weight).bit_length()):
                if not abs(weight) >> shift & 1:
                    continue
                carry[:] = 0
                for digit in range(digits):
                    addend, row = self.slices[component, digit], total[shift + digit]
                    if weight < 0:
                        addend = np.invert(addend, out=sliced)
                    np.bitwise_and(row, addend, out=both)
                    np.bitwise_xor(row, addend, out=row)
                    np.bitwise_or(both, row & carry, out=both)
                    np.bitwise_xor(row, carry, out=row)
                    carry, both = both, carry
                for place in range(shift + digits, width):
                    row = total[place]
                    np.bitwise_and(row, carry, out=both)
                    np.bitwise_xor(row, carry, out=row)
                    carry, both = both, carry
        return list(total), offset

    def best(self, query: np.ndarray, k: int, own_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own_id``, ties to smaller ids."""
        scores, offset = self._scores(query)
        open_rows = np.ones(len(scores[0]) * 64, dtype=np.uint8)
        open_rows[len(self.ids):] = 0
        if own_id is not None:
            open_rows[np.searchsorted(self.ids, own_id):np.searchsorted(self.ids, own_id, "right")] = 0
        equal = np.packbits(open_rows, bitorder="little").view(np.uint64)
        above = np.zeros_like(equal)
        for digits in reversed(scores):
            with_digit = equal & digits
            if int(np.bitwise_count(above | with_digit).sum()) > k:
                equal = with_digit
            else:
                above |= with_digit
                equal &= ~digits

        def rows_of(bitmap: np.ndarray, most: int) -> np.ndarray:
            return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))[:most]

        sure = rows_of(above, k)
        rows = np.concatenate([sure, rows_of(equal, k - len(sure))])
        word, bit = rows >> 6, (rows & 63).astype(np.uint64)
        values = sum((((s[word] >> bit) & np.uint64(1)).astype(np.int64) << p) for p, s in enumerate(scores)) + offset
        return self.ids[rows], values


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring other rows of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows that ``is_query`` selects are
    compared with all rows of the same dimension.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, the inner product of the quantised vectors.  Null ids
    and vectors that are null, empty or hold null or non-finite components take no part.
    Rows that repeat the query's id are its own.  Scores beyond 64-bit numbers count as the
    nearest such number.
    """
    usable = (vectors.where(is_complete("embedding") & F.col("vec_id").isNotNull())
              .select("vec_id", "embedding", F.size("embedding").alias("dimension"), is_query.alias("asks")))
    held, asked = usable.agg(F.sum("dimension"), F.sum(F.when(F.col("asks"), F.col("dimension")))).first()
    blocks, chunks = -(-(held or 1) // BLOCK_COMPONENTS), -(-(asked or 1) // QUERY_COMPONENTS)

    def part(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    def index(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = frame["vec_id"].to_numpy(), np.stack(frame["embedding"].to_list())
        wide = np.array([is_wide(v) for v in vectors])
        block = SlicedBlock.build(ids[~wide], quantised(vectors[~wide]))
        return pd.DataFrame({"dimension": [key[0]], "block": [key[1]], "ids": [block.ids.tobytes()],
                             "slices": [block.slices.tobytes()], "digits": [block.slices.shape[1]],
                             "lowest": [block.lowest], "wide_ids": [ids[wide].tolist()],
                             "wide": [vectors[wide].astype(np.float64).ravel().tolist()]})

    indexed = stored(usable.withColumn("block", part(blocks, 0)).groupBy("dimension", "block").applyInPandas(
        index, "dimension int, block int, ids binary, slices binary, digits int, lowest long, "
               "wide_ids array<long>, wide array<double>"), "bit-slices")

    def search(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        for b in held.itertuples():
            slices = np.frombuffer(b.slices, dtype=np.uint64).reshape(b.dimension, b.digits, -1)
            block = SlicedBlock(np.frombuffer(b.ids, dtype=np.int64), slices, b.lowest)
            wide_ids = np.asarray(b.wide_ids, dtype=np.int64)
            wide = [exact_integers(v) for v in np.asarray(b.wide, dtype=np.float64).reshape(-1, b.dimension)]
            for vec_id, vector in zip(asked["vec_id"].tolist(), asked["embedding"]):
                vector = np.asarray(vector, dtype=np.float64)
                if is_wide(vector):
                    ids = block.ids[block.ids != vec_id]
                    scores = integer_scores(exact_integers(vector), block.values()[block.ids != vec_id].astype(object))
                elif len(block.ids):
                    ids, scores = block.best(quantised(vector), k, vec_id)
                else:
                    ids = scores = block.ids
                if wide:
                    others = wide_ids != vec_id
                    ids = np.append(ids, wide_ids[others])
                    scores = np.append(scores, integer_scores(exact_integers(vector), np.stack(wide)[others]))
                ids, scores = best_of(ids, scores, k)
                found.append(pd.DataFrame({"query_id": vec_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    asked = usable.where("asks").withColumn("chunk", part(chunks, 1)).withColumn("block", every_block)
    keys = ["dimension", "block", "chunk"]
    best = (asked.groupBy(*keys).cogroup(indexed.withColumn("chunk", every_chunk).groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
