"""Packing documents into token sequences of a fixed length, best fit first.

Documents become pieces of at most the sequence length.  Pieces are packed in rounds.  In
each round the pieces that are left, longest first, and the gaps left in the sequences are
both in order of size, and every piece goes to its successor: the smallest gap that holds it.
Several pieces want the same gap, so places in these orders resolve the conflict: the first
pieces of a length take the first gaps of the size that fits them best.  Then the gaps are
updated and sorted again, and the next round begins.

Sizes are whole numbers up to the sequence length.  How many pieces and gaps of each size meet
is therefore settled on counts per size, which do not grow with the documents; pieces and gaps
themselves are sorted, matched and updated by Spark.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.ordering import in_order
from offerlens.llm.storage import stored

TEXTS_AT_ONCE = 200
# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Ids of a byte-level vocabulary in the JSON form of the tokenizers library.

    Made for vocabularies whose ids follow the order of their merges.  Special tokens are
    recognised in a text, and none are added.
    """

    def __init__(self, content: str):
        held = json.loads(content)
        # Printable Latin-1 characters stand for their own byte, the rest for the bytes in turn.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
        self.special = list(special)
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at most ``length``.

    ``docs`` has ``doc_id`` and ``text``; further columns are dropped, a null text is empty, and rows
    that repeat an id are documents of their own.  ``tokenizer`` is the content of a
    tokenizer file.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids`` (32-bit little-endian).  Only documents longer than ``length`` are cut; their first piece
    takes what does not fill a whole one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteTokenizer(tokenizer)
        for rows in (b[i:i + TEXTS_AT_ONCE] for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            pieces = []
            for row, text in enumerate(rows.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                first = len(ids) if len(ids) <= length else len(ids) % length or length
                bounds = [0, *range(first, len(ids) + 1, length)]
                pieces += [(row, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            row, *columns = zip(*pieces)
            types = pa.int32(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), *map(pa.array, columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids"])
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {doc_id}, piece int, start long, length long, ids binary")


class Claim(NamedTuple):
    """In one round, ``pieces`` of one length fill ``gaps`` of one size with ``each`` pieces.

    ``first_piece`` and ``first_gap`` are places in the order of all pieces and of the round's gaps.
    """
    round: int
    length: int
    first_piece: int
    pieces: int
    size: int
    first_gap: int
    gaps: int
    each: int


class Sizes:
    """How many gaps there are of each size, with a search for the smallest that fits."""

    def __init__(self, counts: Mapping[int, int] = {}):
        self.counts = Counter({size: n for size, n in counts.items() if size and n})
        self.order = sorted(self.counts)

    def successor(self, length: int) -> int | None:
        at = bisect_left(self.order, length)
        return self.order[at] if at < len(self.order) else None

    def add(self, size: int, n: int) -> None:
        if size and n:
            if size not in self.counts:
                insort(self.order, size)
            self.counts[size] += n

    def take(self, size: int, n: int) -> None:
        self.counts[size] -= n
        if not self.counts[size]:
            del self.counts[size]
            self.order.remove(size)


def _fill(size: int, length: int, pieces: int, gaps: int, *into: Sizes) -> int:
    """Put up to ``pieces`` into ``gaps`` and note what is left of these; returns the pieces placed."""
    each = size // length
    placed = min(pieces, gaps * each)
    full, rest = divmod(placed, each)
    for sizes in into:
        sizes.add(size - each * length, full)
        sizes.add(size - rest * length, int(rest > 0))
    return placed


def plan_rounds(lengths: Mapping[int, int], capacity: int) -> tuple[list[Claim], list[tuple[int, int]]]:
    """All claims of pieces on gaps, and for each round the number of gaps before it and of sequences it opens.

    ``lengths`` counts the pieces of each length.  A gap is claimed once a round.  Pieces that
    fit no untouched gap wait for what this round leaves of the others, as far as that would hold
    them; only for the rest new sequences are opened, as gaps behind those of the round.
    """
    next_piece, before = {}, 0
    for length in sorted(lengths, reverse=True):
        next_piece[length], before = before, before + lengths[length]
    left, gaps, claims, opened = dict(lengths), Sizes(), [], []
    while left:
        next_gap, before = {}, 0
        for size in gaps.order:
            next_gap[size], before = before, before + gaps.counts[size]
        next_gap[capacity], old, new = before, before, 0
        after, held, waiting = Sizes(), Sizes(), {}
        for length in sorted(left, reverse=True):
            pieces = left[length]
            while pieces:
                size = gaps.successor(length)
                if size is None and (size := held.successor(length)) is not None:
                    n = min(held.counts[size], -(-pieces // (size // length)))
                    held.take(size, n)
                    placed = _fill(size, length, pieces, n, held)
                    waiting[length] = waiting.get(length, 0) + placed
                    pieces -= placed
                    continue
                if size is None:
                    size, n = capacity, -(-pieces // (capacity // length))
                    new += n
                else:
                    n = min(gaps.counts[size], -(-pieces // (size // length)))
                    gaps.take(size, n)
                placed = _fill(size, length, pieces, n, after, held)
                claims.append(Claim(len(opened), length, next_piece[length], placed, size, next_gap[size], n, size // length))
                next_piece[length] += placed
                next_gap[size] += n
                pieces -= placed
        for size in gaps.order:
            after.add(size, gaps.counts[size])
        left, gaps = waiting, after
        opened.append((old, new))
    return claims, opened


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence that holds each (``sequence_id``) and their ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, and may have further columns.  The pieces
    of a sequence follow each other without gaps.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.select(F.struct(*pieces.columns).alias("row")), "pieces")
    length = F.col("row.length")
    placed = in_order(rows, length.desc(), "row.doc_id", "row.piece", label="pieces-in-order")
    lengths = {n: count for n, count in placed.groupBy(length).count().collect()}
    if any(not 0 < n <= capacity for n in lengths):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    claims, opened = plan_rounds(lengths, capacity)
    # One row per pair of sizes that meet in a round, whatever the number of pieces.
    claimed = F.broadcast(spark.createDataFrame(claims, ", ".join(f"{c} long" for c in Claim._fields)))

    gaps = spark.createDataFrame([], "sequence_id long, size long, place long")
    rounds, started = gaps.select(F.lit(0).alias("round"), F.lit(0).alias("gap"), "sequence_id"), 0
    for number, (old, new) in enumerate(opened):
        fresh = spark.range(started, started + new).select(
            F.col("id").alias("sequence_id"), F.lit(capacity).alias("size"), (F.col("id") - started + old).alias("place"))
        gaps, started = gaps.unionByName(fresh), started + new
        rounds = rounds.unionByName(gaps.select(F.lit(number).alias("round"), F.col("place").alias("gap"), "sequence_id"))
        if number + 1 < len(opened):
            here = claimed.where(F.col("round") == number).withColumnRenamed("size", "of_size")
            nth = F.col("place") - F.col("first_gap")
            mine = (F.col("size") == F.col("of_size")) & (nth >= 0) & (nth < F.col("gaps"))
            filled = F.least("each", F.col("pieces") - nth * F.col("each")) * F.col("length")
            left = gaps.join(here, mine, "left").select(
                "sequence_id", (F.col("size") - F.coalesce(filled, F.lit(0))).alias("size"))
            gaps = in_order(left.where("size > 0"), "size", "sequence_id", label="gaps")

    nth = F.col("place") - F.col("first_piece")
    matched = placed.join(claimed, (length == F.col("length")) & (nth >= 0) & (nth < F.col("pieces"))).select(
        "row", "round", (F.col("first_gap") + F.floor(nth / F.col("each"))).alias("gap"),
        (F.lit(capacity) - F.col("size") + nth % F.col("each") * F.col("length")).alias("offset"))
    return matched.join(rounds, ["round", "gap"]).select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed ``ids`` of every sequence: ``sequence_id`` and ``ids``, joined in order of ``offset``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
