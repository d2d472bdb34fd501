"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors at the median of a random projection, again and again.
Vectors close to a split go to both sides, so close pairs are rarely separated, and
several trees make up for the rest.  Vectors are compared inside the leaves; verified
links of all trees are joined to groups.  The links of each vector are then counted
exactly inside its group.

Upper splits are fitted on a bounded sample and applied to every vector; each part is
split further where it is compared.  Splits avoid crowds of vectors, which would go to
both sides.  A part that stays too large for one task is cut into blocks, and every two
blocks are compared by a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.components import connected_components
from offerlens.llm.storage import stored
from offerlens.llm.vectors import is_complete

TREES = 5
SAMPLE_ROWS = 16_384
PART_ROWS = 8_192
LEAF_ROWS = 400
COUNTED_TOGETHER = 2_048
SPLIT_AT = sorted(np.linspace(0.1, 0.9, 17), key=lambda share: abs(share - 0.5))


@dataclass
class Split:
    """A hyperplane; vectors within ``margin`` of it belong to both sides."""

    direction: np.ndarray
    at: float
    margin: float

    def sides(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = units @ self.direction - self.at
        return place <= self.margin, place >= -self.margin


def unit_vectors(vectors) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def random_split(units: np.ndarray, threshold: float, rng: np.random.Generator) -> Split | None:
    """Split along a random direction, as near to the median as few vectors go to both sides.

    None if there is no such place because most vectors are crowded together.
    """
    direction = rng.standard_normal(units.shape[1])
    direction /= np.linalg.norm(direction)
    # Half the usual distance, along one direction, of two vectors at the threshold.
    margin = 0.5 * np.sqrt((2 - 2 * threshold) / units.shape[1])
    places = np.sort(units @ direction)
    for at in np.quantile(places, SPLIT_AT):
        left, right = np.searchsorted(places, at + margin, "right"), len(places) - np.searchsorted(places, at - margin)
        if left + right < 1.25 * len(places) and max(left, right) < 0.95 * len(places):
            return Split(direction, float(at), margin)
    return None


def upper_tree(sample: np.ndarray, part_rows: float, threshold: float, rng: np.random.Generator):
    """Nested ``(split, left, right)`` down to ``part_rows`` of the sample; None marks a part."""
    split = random_split(sample, threshold, rng) if len(sample) > max(part_rows, 64) else None
    if split is None:
        return None
    left, right = split.sides(sample)
    return (split, upper_tree(sample[left], part_rows, threshold, rng),
            upper_tree(sample[right], part_rows, threshold, rng))


def parts_of(tree, units: np.ndarray, rows: np.ndarray, part: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Number of each part of ``tree`` and the ``rows`` that belong to it."""
    if tree is None:
        yield part, rows
        return
    for side, inside, child in zip((0, 1), tree[0].sides(units[rows]), tree[1:]):
        yield from parts_of(child, units, rows[inside], 2 * part + side)


def links_in_leaf(units: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that connect the close vectors of a leaf, at most one fewer than it has rows."""
    links, left = [], np.arange(len(units))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            some, reached = np.array(reached[-256:]), reached[:-256]
            near = units[left] @ units[some].T >= threshold
            found = near.any(axis=1)
            links += zip(some[near[found].argmax(axis=1)].tolist(), left[found].tolist())
            reached += left[found].tolist()
            left = left[~found]
    return links


def links_across(units: np.ndarray, first: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links between two blocks, at most one for every two groups that links inside the blocks make.

    ``first`` tells which rows are in the first block.
    """
    group = np.arange(len(units))
    for block in (np.flatnonzero(first), np.flatnonzero(~first)):
        for i, j in links_in_leaf(units[block], threshold):
            group[block[j]] = group[block[i]]
    across = [(i, j) for i, j in links_in_leaf(units, threshold) if first[i] != first[j]]
    return list({(min(group[i], group[j]), max(group[i], group[j])): (i, j) for i, j in across}.values())


def links_in_part(units: np.ndarray, rows: np.ndarray, threshold: float,
                  rng: np.random.Generator) -> Iterator[tuple[int, int]]:
    """Split ``rows`` on until they fit a leaf or are crowded together, and link the vectors of each leaf."""
    split = random_split(units[rows], threshold, rng) if len(rows) > LEAF_ROWS else None
    if split is not None:
        for side in split.sides(units[rows]):
            yield from links_in_part(units, rows[side], threshold, rng)
        return
    yield from ((int(rows[i]), int(rows[j])) for i, j in links_in_leaf(units[rows], threshold))


def _forest_links(distinct: DataFrame, dimension: int, threshold: float, trees: int, seed: int) -> DataFrame:
    rows = distinct.where(F.col("dimension") == dimension)
    sampled = rows.orderBy(F.xxhash64("first_id")).limit(SAMPLE_ROWS).select("embedding").toPandas()
    units = unit_vectors(sampled["embedding"])
    part_rows = PART_ROWS * len(units) / rows.count()
    forest = [upper_tree(units, part_rows, threshold, np.random.default_rng([seed, t])) for t in range(trees)]

    def places(frame: pd.DataFrame) -> Iterator[tuple[int, int, np.ndarray]]:
        units = unit_vectors(frame["embedding"]) if len(frame) else None
        for t, tree in enumerate(forest if len(frame) else ()):
            for part, inside in parts_of(tree, units, np.arange(len(frame))):
                yield t, part, inside

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(t, part, len(inside)) for t, part, inside in places(frame)], columns=["tree", "part", "n"])

    sizes = (rows.select("embedding").mapInPandas(measure, "tree int, part long, n long")
             .groupBy("tree", "part").agg(F.sum("n").alias("n")).where(F.col("n") > 2 * PART_ROWS))
    blocks = {(r.tree, r.part): -(-r.n // PART_ROWS) for r in sizes.collect()}

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            mixed = pd.util.hash_array(frame["first_id"].to_numpy())
            for t, part, inside in places(frame):
                n = blocks.get((t, part), 1)
                own = (mixed[inside] % np.uint64(n)).astype(np.int32)
                for other in range(n):
                    yield frame.iloc[inside].assign(tree=t, part=part, own=own, low=np.minimum(own, other),
                                                    high=np.maximum(own, other))

    def link(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        tree, part, low, high = map(int, key)
        ids, units = frame["first_id"].to_numpy(), unit_vectors(frame["embedding"])
        if low != high:
            found = links_across(units, frame["own"].to_numpy() == low, threshold)
        elif (tree, part) in blocks:
            found = links_in_leaf(units, threshold)
        else:
            found = links_in_part(units, np.arange(len(ids)), threshold, np.random.default_rng([seed, tree, part]))
        pairs = np.array(list(found), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    routed = rows.select("first_id", "embedding").mapInPandas(
        route, "first_id long, embedding array<double>, tree int, part long, own int, low int, high int")
    return routed.groupBy("tree", "part", "low", "high").applyInPandas(link, "a long, b long")


def _link_counts(members: DataFrame, threshold: float) -> DataFrame:
    """Links of each distinct vector to the others of its group (``first_id``, ``others``).

    Large groups are cut into blocks, and every two blocks are compared by a task.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / COUNTED_TOGETHER).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    cells = (members.join(sizes, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("first_id", "embedding", "copies", "component", "own",
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def count(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        units, copies = unit_vectors(frame["embedding"]), frame["copies"].to_numpy()
        own, (_, low, high) = frame["own"].to_numpy(), key
        total = np.zeros(len(frame), dtype=np.int64)
        for block, other in {(low, high), (high, low)}:
            ours, theirs = np.flatnonzero(own == block), np.flatnonzero(own == other)
            for rows in np.array_split(ours, max(1, len(ours) // 256)):
                near = units[rows] @ units[theirs].T >= threshold
                near &= rows[:, None] != theirs
                total[rows] += near @ copies[theirs]
        return pd.DataFrame({"first_id": frame["first_id"], "others": total})

    return (cells.groupBy("component", "low", "high").applyInPandas(count, "first_id long, others long")
            .groupBy("first_id").agg(F.sum("others").alias("others")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, trees: int = TREES, seed: int = 11) -> DataFrame:
    """Group the vectors that links of cosine ``threshold`` or more connect.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns one row per row of it:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable) and ``kept``.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing; so do vectors of different dimension.
    Equal vectors are compared once, with the number of their copies.
    """
    usable = is_complete("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    keyed = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    distinct = stored(keyed.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("dimension", F.size("embedding")), "distinct-vectors")
    dimensions = [r.dimension for r in distinct.select("dimension").distinct().collect()]
    links = distinct.select(F.col("first_id").alias("a"), F.col("first_id").alias("b")).where("false")
    for dimension in dimensions:
        links = links.union(_forest_links(distinct, dimension, threshold, trees, seed))
    groups = connected_components(links, "a", "b")
    members = stored(distinct.join(groups, F.col("first_id") == F.col("node")).drop("node", "dimension"), "vector-groups")
    counts = (members.select("first_id", "component").join(_link_counts(members, threshold), "first_id"))
    named = distinct.join(counts, "first_id", "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    found = keyed.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
