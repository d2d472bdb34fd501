"""Repeated passages: bytes covered by a long string that also stands earlier.

Every ``length``-byte window has an anchor: the smallest hash among the short strings
inside it.  Equal windows have equal anchors, so only windows with the same anchor are
compared.  Consecutive windows with one anchor form a segment:

1. Segments are sorted by anchor and content.  A segment that equals an earlier one is
   repeated as a whole; an anchor with one segment only has nothing to compare.
2. Where an anchor has too many different segments for one task, as around a passage that
   many documents share, these are cut again by the hashes of longer strings.  The part
   that lies inside the passage then equals that of the other documents, and the rest halves.
3. All other segments are fetched from their texts.  Those of one anchor are compared byte by
   byte through the sorted suffixes of the collection that they form (``suffix_order``).
4. The repeated windows of each text are merged and their bytes removed.

Whole segments are compared by two 64-bit hashes, of their anchor and of all their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import stored
from offerlens.llm.suffix_order import later_repeats

LENGTH = 100
ANCHOR_BYTES = 32
WINDOWS_TOGETHER = 1 << 16
CUT_TOGETHER = 1 << 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CONTENT_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def window_hashes(text: np.ndarray, size: int, factor: np.uint64 = _FACTOR) -> np.ndarray:
    """Hash of every ``size``-byte window, doubling the hashed width until it fits."""
    hashes, width, factor = text.astype(np.uint64) + np.uint64(1), 1, np.array([factor])
    while 2 * width <= size:
        hashes, factor, width = hashes[:-width] * factor + hashes[width:], factor * factor, 2 * width
    count = len(text) - size + 1
    return _mixed(hashes[:count] * _MIX + _mixed(hashes[size - width:size - width + count]))


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width, count = 1, len(values) - size + 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:count], values[size - width:size - width + count])


def _near_repeats(strings: np.ndarray, anchors: np.ndarray, width: int) -> np.ndarray:
    """Anchors whose short string follows itself with no other anchor between."""
    edge = np.full(width - 1, ~np.uint64(0))
    highest = ~_sliding_minimum(np.concatenate([edge, ~anchors, edge]), width)
    used = strings[strings == highest]
    return np.unique(used[1:][used[1:] == used[:-1]])


def segments(texts: list[bytes], length: int, short: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor, content hash, first window and number of windows of each segment.

    Anchors are hashes of ``short`` bytes.  The number of windows is below zero if the
    segment may repeat windows within itself.  Segments have at most ``length`` windows.
    """
    sizes = np.array([len(t) for t in texts])
    if sizes.max(initial=0) < length:
        return (np.empty(0, np.int64),) * 5
    data, ends = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(sizes)
    strings = window_hashes(data, short)
    anchors = _sliding_minimum(strings, length - short + 1)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(anchors)]
    inside = np.arange(length, length + len(anchors)) <= ends[text]
    near = _near_repeats(strings, np.where(inside, anchors, np.uint64(0)), length - short + 1)
    at = np.flatnonzero(inside)
    anchors, text, content = anchors[at], text[at], window_hashes(data, length, _CONTENT_FACTOR)[at]
    new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))
    place = np.arange(len(at))
    since = place - np.maximum.accumulate(np.where(new, place, 0))
    # An anchor as long as the window is the window: its equal neighbours repeat it.
    starts = np.flatnonzero(since < 2 if short == length else since % length == 0)
    windows = np.diff(np.append(starts, len(at)))
    if short == length:
        content = content[starts]
    else:
        content = np.add.reduceat(content, starts)
        windows = np.where(np.isin(anchors[starts], near), -windows, windows)
    text = text[starts]
    return text, anchors[starts].view(np.int64), content.view(np.int64), at[starts] - (ends - sizes)[text], windows


def _cut_segments(batches: Iterator[pa.RecordBatch], length: int, short: int,
                  with_bytes: bool) -> Iterator[pa.RecordBatch]:
    """Segments of the texts in ``bytes``, which begin at ``start`` of their documents."""
    for batch in batches:
        sizes = np.array([len(t) for t in batch.column("bytes").to_pylist()], dtype=np.int64)
        groups = np.cumsum(sizes) // CUT_TOGETHER
        for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(groups)) + 1):
            if not len(rows):
                continue
            part = batch.slice(rows[0], len(rows))
            texts = part.column("bytes").to_pylist()
            text, anchor, content, start, windows = segments(texts, length, short)
            columns = [anchor, content, part.column("doc_id").to_numpy()[text],
                       start + part.column("start").to_numpy()[text], windows]
            arrays = [pa.array(c.astype(np.int64)) for c in columns]
            if with_bytes:
                ends = start + np.abs(windows) + length - 1
                arrays.append(pa.array([texts[t][a:b] for t, a, b in zip(*(x.tolist() for x in (text, start, ends)))],
                                       pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "content", "doc_id", "start", "windows",
                                                            "bytes"][:len(arrays)])


def _judge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, content and place: repeats, and first ones that differ under an anchor."""
    held, shown = None, False  # First and last row of the anchor that goes on.
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        known = 0 if held is None else len(held)
        if known:
            rows = pa.concat_tables([held, rows]).combine_chunks()
        anchor, content, doc, start, windows = (rows.column(i).to_numpy() for i in range(5))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new = new_anchor | np.append(True, content[1:] != content[:-1])
        same_place = np.append(False, (doc[1:] == doc[:-1]) & (start[1:] == start[:-1]))
        group = np.cumsum(new_anchor) - 1
        compared = new & ((np.bincount(group, new)[group] > 1) | (windows < 0))
        fresh = np.arange(len(rows)) >= known
        repeated = ~new & ~same_place & fresh
        if known:
            fresh[0] = not shown
        out = repeated | (compared & fresh)
        found = [*(pa.array(c[out]) for c in (doc, start, np.abs(windows), anchor)), pa.array(repeated[out])]
        names = ["doc_id", "start", "windows", "anchor", "repeated"]
        if "bytes" in rows.column_names:
            found.append(rows.column("bytes").filter(pa.array(out)))
            names.append("bytes")
        yield from pa.table(found, names=names).to_batches()
        first = int(np.flatnonzero(new_anchor)[-1])
        shown = bool(compared[first]) or (shown and first == 0)
        held = rows.take([first, len(rows) - 1] if first < len(rows) - 1 else [first])


def _fetch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Bytes of each wanted segment."""
    names = ["anchor", "doc_id", "start", "windows", "crowded", "bytes"]
    types = [*[pa.int64()] * 4, pa.bool_(), pa.binary()]
    for batch in batches:
        for row in batch.to_pylist():
            found = [(p["anchor"], row["doc_id"], p["start"], p["windows"], p["crowded"],
                      row["bytes"][p["start"]:p["start"] + p["windows"] + length - 1]) for p in row["parts"]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)


def repeated_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text number, first window and number of windows of each run that also stands earlier."""
    data, sizes = np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    # Every shorter string of a repeated window is repeated, too. Other windows are left out.
    short = -(-2 * length // 3)
    slots = (window_hashes(data, short) >> np.uint64(63 - len(data).bit_length())).astype(np.int64)
    again = np.bincount(slots)[slots] > 1
    count = len(data) - length + 1
    missing = np.append(0, np.cumsum(~again))
    wide = length - short + 1
    at = np.flatnonzero((missing[wide:wide + count] == missing[:count]) & (text[:count] == text[length - 1:]))
    if not len(at):
        return (np.empty(0, np.int64),) * 3

    def runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = np.append(True, (np.diff(places) != 1) | (np.diff(text[places]) != 0))
        first = np.flatnonzero(new)
        return places[first], np.diff(np.append(first, len(places)))

    first, windows = runs(at)
    lengths = windows + length - 1
    origin = np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    found = origin[later_repeats(data[origin], lengths, length)]
    if not len(found):
        return (np.empty(0, np.int64),) * 3
    first, windows = runs(found)
    return text[first], first - starts[text[first]], windows


def _repeated_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that also stand earlier; segments come sorted by anchor and place."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        places = np.stack([rows.column(i).to_numpy() for i in range(3)])
        own = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0)))
        text, first, windows = repeated_runs(rows.column("bytes").take(pa.array(own)).to_pylist(), length)
        _, doc, start = places[:, own[text]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc, start + first, windows)],
                                          names=["doc_id", "start", "windows"])

    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        anchor = rows.column("anchor").to_numpy()
        last = int(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))[-1])
        if last:
            yield compared(rows.slice(0, last))
        held = rows.slice(last)
    if held is not None:
        yield compared(held)


def without_repeats(text: bytes, repeats: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """``text`` without the bytes of its repeated windows, and the number of removed runs."""
    change = np.zeros(len(text) + 1, dtype=np.int64)
    for start, windows in repeats:
        change[start] += 1
        change[start + windows + length - 1] -= 1
    removed = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(removed & ~np.append(False, removed[:-1])))
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), runs


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Texts are compared as UTF-8 bytes and taken in the order of ``doc_id``; earlier means
    in a text with a smaller id, or further ahead in the same text.  All strings are
    judged on the input.  Returns ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes,
    which may break a character) and ``n_spans`` per row.  Null texts are empty.  Rows
    that repeat an id must repeat its text and count as one document; rows with a null
    id are returned as they are.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    named = texts.where("doc_id is not null")

    def judged(parts: DataFrame, short: int, with_bytes: bool) -> DataFrame:
        more = ", bytes binary" if with_bytes else ""
        cut = parts.select("doc_id", "start", "bytes").mapInArrow(
            lambda it: _cut_segments(it, length, short, with_bytes),
            "anchor long, content long, doc_id long, start long, windows long" + more)
        return stored(cut.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start").mapInArrow(
            _judge_segments, "doc_id long, start long, windows long, anchor long, repeated boolean" + more), "segments")

    def to_compare(found: DataFrame) -> DataFrame:
        different = found.where("not repeated").drop("repeated")
        crowded = (different.groupBy("anchor").agg(F.sum("windows").alias("together"))
                   .where(F.col("together") > WINDOWS_TOGETHER).select("anchor", F.lit(True).alias("many")))
        return different.join(crowded, "anchor", "left").withColumn("crowded", F.coalesce("many", F.lit(False))).drop("many")

    columns, short = ["doc_id", "start", "windows"], min(ANCHOR_BYTES, length)
    found = judged(named.withColumn("start", F.lit(0).cast("long")), short, False)
    repeats = found.where("repeated").select(columns)
    wanted = to_compare(found).groupBy("doc_id").agg(
        F.collect_set(F.struct("anchor", "start", "windows", "crowded")).alias("parts"))
    parts = stored(named.join(wanted, "doc_id").select("doc_id", "bytes", "parts").mapInArrow(
        lambda it: _fetch(it, length),
        "anchor long, doc_id long, start long, windows long, crowded boolean, bytes binary"), "different-segments")
    kept_together = ["anchor", "doc_id", "start", "bytes"]
    together, crowded = parts.where("not crowded").select(kept_together), parts.where("crowded")
    while short < length and not crowded.isEmpty():
        short += (length - short + 1) // 2
        found = judged(crowded, short, True)
        repeats = repeats.union(found.where("repeated").select(columns))
        parts = to_compare(found)
        together = together.union(parts.where("not crowded").select(kept_together))
        crowded = parts.where("crowded")
    windows = together.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(
        lambda it: _repeated_windows(it, length), "doc_id long, start long, windows long")
    repeats = repeats.union(windows).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))

    @F.pandas_udf("n_bytes long, kept binary, n_spans long")
    def keep(text: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for data, repeated in zip(text, found):
            spans = [] if repeated is None else [(r["start"], r["windows"]) for r in repeated]
            rows.append((len(data), *without_repeats(data, spans, length)))
        return pd.DataFrame(rows, columns=["n_bytes", "kept", "n_spans"])

    return texts.join(repeats, "doc_id", "left").select("doc_id", keep("bytes", "repeats").alias("k")).select("doc_id", "k.*")
