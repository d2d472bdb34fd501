"""Removal of lines that repeat an earlier line, give or take a few edits.

A line is cut into one segment more than the edits allowed, so two similar lines share
at least one segment unchanged, shifted by no more than the edits before it.  Each line
is entered under its own segments and under the substrings at which a segment of a
line of its length or slightly shorter could stand.  Lines that meet under a key are
verified by their edit distance, computed with bit vectors over the band of diagonals
that the allowed edits can reach.  Lines too short for edits to tell them apart are
removed where they repeat an earlier line exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.components import connected_components
from offerlens.llm.linking import links_by_key
from offerlens.llm.storage import stored

MAX_EDITS = 2
MIN_CHARACTERS = 20


def _common_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether ``most`` insertions, deletions or substitutions turn ``a`` into ``b``.

    Bit d of ``reached[e]`` tells that e edits lead to diagonal d of the band.
    """
    if abs(len(a) - len(b)) > most:
        return False
    start = _common_start(a, b)
    a, b = a[start:], b[start:]
    band = (1 << 2 * most + 1) - 1
    reached = [((1 << e + 1) - 1) << most & band for e in range(most + 1)]
    for column, letter in enumerate(b):
        same = 0
        for d in range(2 * most + 1):
            row = column - most + d
            if 0 <= row < len(a) and a[row] == letter:
                same |= 1 << d
        before, reached = reached, []
        for e, old in enumerate(before):
            new = old & same
            if e:
                new |= before[e - 1] | before[e - 1] >> 1 | reached[e - 1] << 1
            reached.append(new & band)
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + most) & 1)


def segment_bounds(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and size of ``parts`` nearly equal segments of a line."""
    cuts = [length * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def line_keys(line: str, most: int) -> Iterator[int]:
    """Keys such that lines within ``most`` edits of each other share one.

    For every indexed length up to ``most`` below the line's own, segment i can only be
    found where at most i edits lie before it and the others behind it.
    """
    for shorter in range(most + 1):
        length = len(line) - shorter
        for i, (start, size) in enumerate(segment_bounds(length, most + 1)):
            behind = most - i
            for at in range(max(start - i, start + shorter - behind), min(start + i, start + shorter + behind) + 1):
                if 0 <= at <= len(line) - size:
                    content = line[at:at + size].encode("utf-8", "replace")
                    yield xxhash.xxh64_intdigest(content, length * (most + 1) + i)


def _keyed(batches: Iterator[pa.RecordBatch], most: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            lines = {x for t in batch.column(0).slice(first, 500).to_pylist() for x in t.split("\n")
                     if len(x) >= least and x.strip(" \t\n\v\f\r")}
            keys, owners = [], []
            for line in lines:
                own = set(line_keys(line, most))
                keys.extend(own)
                owners += [xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.array(c, dtype=np.uint64).view(np.int64)) for c in (keys, owners)],
                                             names=["key", "line"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows, of those sorted by key and line, whose key has several lines."""
    rows, before = np.empty((2, 0), np.int64), None

    def judged(rows: np.ndarray, after: int | None) -> pa.RecordBatch:
        key = rows[0]
        several = (np.append(before, key[:-1]) if before is not None else np.append(~key[:1], key[:-1])) == key
        several |= np.append(key[1:], after if after is not None else ~key[-1:]) == key
        return pa.RecordBatch.from_arrays([pa.array(c[several]) for c in rows], names=["key", "line"])

    for batch in batches:
        rows = np.concatenate([rows, [c.to_numpy() for c in batch.columns]], axis=1)
        if rows.shape[1] < 2:
            continue
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
        if rows.shape[1] > 1:
            yield judged(rows[:, :-1], int(rows[0, -1]))
            before, rows = int(rows[0, -2]), rows[:, -1:]
    if rows.shape[1]:
        yield judged(rows, None)


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Positions of the lines to remove, as array ``removed`` per ``doc_id`` that has any.

    Of all lines that ``max_edits`` or fewer edits connect, the first stays, in the order
    of ``doc_id`` and position.  Lines shorter than ``min_characters`` are only connected if
they are equal.  Blank lines, which part paragraphs, stay.  Rows that
    repeat an id must repeat its text and count as one document; rows with a null id or
    text are left out.
    """
    named = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    lines = named.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "content")).where(
        F.col("content").rlike(r"[^\x20\x09-\x0D]"))
    places = stored(lines.select(F.xxhash64("content").alias("line"), F.struct("doc_id", "at").alias("place")), "line-places")

    shared = stored(named.select("text").mapInArrow(lambda it: _keyed(it, max_edits, min_characters), "key long, line long")
                    .repartition("key").sortWithinPartitions("key", "line").mapInArrow(_shared, "key long, line long"), "line-keys")
    texts = (lines.select(F.xxhash64("content").alias("line"), "content")
             .join(shared.select("line").distinct(), "line", "left_semi")
             .groupBy("line").agg(F.min("content").alias("item")))

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.array([within_edits(x, y, max_edits) for x, y in zip(a, b)], dtype=bool)

    links = links_by_key(shared.join(texts, "line").withColumnRenamed("line", "id"), "O", close)
    classes = connected_components(links, "a", "b")
    firsts = (places.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"))
              .join(classes, F.col("line") == F.col("node"), "left")
              .select("line", "first", "last", F.coalesce("component", "line").alias("class")))
    repeated = firsts.groupBy("class").agg(F.min("first").alias("kept"), F.max("last").alias("last")).where("kept != last")
    kept = firsts.select("line", "class").join(repeated.select("class", "kept"), "class").select("line", "kept")
    return (places.join(kept, "line").where("place != kept").select("place.*")
            .groupBy("doc_id").agg(F.collect_set("at").alias("removed")))


def without_lines(text: str, removed: str) -> Column:
    """Text without the lines at the positions ``removed``; null texts stay null."""
    @F.pandas_udf("string")
    def keep(texts: pd.Series, removed: pd.Series) -> pd.Series:
        left = []
        for t, gone in zip(texts, removed):
            if t is not None and gone is not None:
                gone = set(gone)
                t = "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)
            left.append(t)
        return pd.Series(left, dtype=object)
    return keep(F.col(text), F.col(removed))


def remove_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """All columns and rows of ``docs``, with ``text`` rid of its repeated lines.

    Adds ``removed_lines``, the number of lines taken out, in place of a column of that
    name.  See ``repeated_lines`` for which these are.
    """
    gone = repeated_lines(docs, max_edits, min_characters).select(
        F.col("doc_id").alias("_of_doc"), F.col("removed").alias("_removed"))
    return (docs.join(gone, F.col("doc_id") == F.col("_of_doc"), "left")
            .withColumn("text", without_lines("text", "_removed"))
            .withColumn("removed_lines", F.coalesce(F.size("_removed"), F.lit(0)))
            .drop("_of_doc", "_removed"))
