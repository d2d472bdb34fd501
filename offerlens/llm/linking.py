"""Verified links between rows that share a key, without listing all pairs.

Rows arrive sorted by key.  Inside a run of equal keys, rows already linked
(directly or through others) are not compared again, and only links that join
two groups are returned: at most one fewer than the run has rows.  A run longer
than one block is cut into blocks; the blocks are stored and compared with each
other by separate tasks, so no task holds more than two blocks of a key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import stored

BLOCK_ROWS = 4096
_FOUND = "a long, b long, key long, block int, ids binary, items binary"
Close = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _to_bytes(items: np.ndarray) -> bytes:
    return json.dumps(items.tolist()).encode() if items.dtype == object else items.tobytes()


def _from_bytes(data: bytes, dtype: str) -> np.ndarray:
    return np.array(json.loads(data), dtype=object) if dtype == "O" else np.frombuffer(data, dtype=dtype)


class _Groups:
    """Disjoint groups of row numbers."""

    def __init__(self, n: int):
        self.parent = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def _root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return int(i)

    def apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return self.parent[i] != self.parent[j]

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        if not len(i):
            return
        for x, y in zip(i.tolist(), j.tolist()):
            a, b = self._root(x), self._root(y)
            if a != b:
                self.parent[max(a, b)] = min(a, b)
                self.links.append((x, y))
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return
            self.parent = up


def _links_in_runs(keys: np.ndarray, items: np.ndarray, close: Close) -> list[tuple[int, int]]:
    groups = _Groups(len(keys))
    left, step = np.arange(len(keys)), 1
    while True:
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return groups.links
        i = left[groups.apart(left, left + step)]
        near = close(items[i], items[i + step])
        groups.join(i[near], i[near] + step)
        step += 1


def _links_between(first: np.ndarray, second: np.ndarray, close: Close) -> list[tuple[int, int]]:
    groups = _Groups(len(first) + len(second))
    j = np.arange(len(second))
    for i in range(len(first)):
        far = j[groups.apart(np.full(len(j), i), j + len(first))]
        near = far[close(np.repeat(first[i:i + 1], len(far)), second[far])]
        groups.join(np.full(len(near), i), near + len(first))
    return [(x, y - len(first)) for x, y in groups.links]


def _batch(links=((), ()), blocks=()) -> pa.RecordBatch:
    a, b = (np.asarray(x, dtype=np.int64) for x in links)
    n, m = len(a), len(blocks)
    columns = list(zip(*blocks)) if m else [()] * 4
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([pa.array(a), pa.nulls(m, pa.int64())]),
        pa.concat_arrays([pa.array(b), pa.nulls(m, pa.int64())]),
        *(pa.concat_arrays([pa.nulls(n, kind), pa.array(values, kind)]) for values, kind in
          zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary())))],
        names=["a", "b", "key", "block", "ids", "items"])


def _scan(batches: Iterator[pa.RecordBatch], dtype: str, close: Close) -> Iterator[pa.RecordBatch]:
    keys = ids = items = None
    block_no: dict[int, int] = {}

    def columns(batch):
        value = batch.column(2).to_numpy(zero_copy_only=False).astype(dtype)
        return batch.column(0).to_numpy(), batch.column(1).to_numpy(), value

    def linked(k, i, v):
        shared = np.zeros(len(k), dtype=bool)
        shared[1:] = k[1:] == k[:-1]
        shared[:-1] |= shared[1:]
        k, i, v = k[shared], i[shared], v[shared]
        pairs = np.array(_links_in_runs(k, v, close), dtype=np.int64).reshape(-1, 2)
        return _batch((i[pairs[:, 0]], i[pairs[:, 1]]))

    def finish(k, i, v):
        """Rows whose keys are complete; the last part of a run stored in blocks is one more block."""
        if len(k) and int(k[0]) in block_no:
            end = int(np.searchsorted(k != k[0], True))
            yield linked(k[:end], i[:end], v[:end])
            yield _batch(blocks=[(int(k[0]), block_no.pop(int(k[0])), i[:end].tobytes(), _to_bytes(v[:end]))])
            k, i, v = k[end:], i[end:], v[end:]
        if len(k):
            yield linked(k, i, v)

    for batch in batches:
        k, i, v = columns(batch)
        if keys is not None:
            k, i, v = np.concatenate([keys, k]), np.concatenate([ids, i]), np.concatenate([items, v])
        if not len(k):
            continue
        last = len(k) - int(np.searchsorted(k[::-1] != k[-1], True))
        yield from finish(k[:last], i[:last], v[:last])
        k, i, v = k[last:], i[last:], v[last:]
        while len(k) > BLOCK_ROWS:
            n, key = BLOCK_ROWS, int(k[0])
            yield linked(k[:n], i[:n], v[:n])
            yield _batch(blocks=[(key, block_no.get(key, 0), i[:n].tobytes(), _to_bytes(v[:n]))])
            block_no[key] = block_no.get(key, 0) + 1
            k, i, v = k[n:], i[n:], v[n:]
        keys, ids, items = k, i, v
    if keys is not None:
        yield from finish(keys, ids, items)


def _compare(batches: Iterator[pa.RecordBatch], dtype: str, close: Close) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            i, j = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "other_ids"))
            pairs = np.array(_links_between(_from_bytes(row["items"], dtype),
                                            _from_bytes(row["other_items"], dtype), close),
                             dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(i[pairs[:, 0]]), pa.array(j[pairs[:, 1]])],
                                             names=["a", "b"])


def links_by_key(rows: DataFrame, dtype: str, close: Close) -> DataFrame:
    """Links ``(a, b)`` that connect all rows which share a key and are close.

    ``rows`` has the columns ``key`` (long), ``id`` (long) and ``item`` (numbers of the
    numpy type ``dtype``, or texts with "O"), none of them null.  ``close``
    takes two equally long numpy arrays of items and tells which pairs are close.
    Rows that are close end in one group when the links are followed; links
    between rows that are connected already are left out.
    """
    in_order = rows.select("key", "id", "item").repartition("key").sortWithinPartitions("key", "id")
    found = stored(in_order.mapInArrow(lambda it: _scan(it, dtype, close), _FOUND), "key-links")
    blocks = found.where("key is not null").select("key", "block", "ids", "items")
    other = blocks.select("key", F.col("block").alias("other"), F.col("ids").alias("other_ids"),
                          F.col("items").alias("other_items"))
    pairs = (blocks.join(other, "key").where("block < other")
             .select("ids", "items", "other_ids", "other_items")
             .repartition(F.xxhash64("ids", "other_ids")))
    across = pairs.mapInArrow(lambda it: _compare(it, dtype, close), "a long, b long")
    return found.where("a is not null").select("a", "b").union(across)
