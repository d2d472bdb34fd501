"""A Merkle manifest of a dataset, and its versions with single changed rows.

Rows are leaves.  The leaves of a source, in key order, form a tree in which every
three neighbours have one parent; the roots of all sources, in the order of their
names, form another tree whose root stands for the whole dataset.

Trees are held as aligned blocks of up to 729 neighbours, six levels high.  Blocks are
built by separate tasks, and their tops are the members of the next tier of blocks.  Changing
one leaf gives a new version of the tree: only the ancestors of that leaf are copied,
first inside its block and then along the path of shared nodes above it, while all other
nodes stay shared with the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.ordering import in_order
from offerlens.llm.storage import stored

FANOUT = 3
BLOCK_LEVELS = 6
BLOCK = FANOUT ** BLOCK_LEVELS
SELF = "*"  # Stands for the node itself among its siblings in a step of a proof.


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: per value ``-`` if null, else its number of bytes, ``:`` and its text."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


def _parent(run: Sequence[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def block_levels(members: Sequence[str], tree_size: int) -> list[list[str]]:
    """All levels of a block, members first.

    A tree that fits into one block ends at its root; the blocks of a larger tree all
    have the same height, also one with a single member.
    """
    levels = [list(members)]
    height = next((h for h in range(BLOCK_LEVELS) if FANOUT ** h >= tree_size), BLOCK_LEVELS)
    for _ in range(height):
        below = levels[-1]
        levels.append([_parent(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def steps_up(levels: list[list[str]], position: int) -> list[str]:
    """For each level below the top, the siblings of the node's run around ``SELF``."""
    steps = []
    for level in levels[:-1]:
        first = position - position % FANOUT
        steps.append("".join([*level[first:position], SELF, *level[position + 1:first + FANOUT]]))
        position //= FANOUT
    return steps


def copied_path(node: str, steps: Sequence[str]) -> str:
    """Root of the version in which ``node`` stands at the start of ``steps``."""
    for step in steps:
        node = _parent([step.replace(SELF, node)])
    return node


@F.pandas_udf(T.StringType())
def _top(members: pd.Series, sizes: pd.Series) -> pd.Series:
    return pd.Series([block_levels(m, n)[-1][0] for m, n in zip(members, sizes)])


def _blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """One row per aligned block of ``nodes`` (``tree``, ``size``, ``position``, ``digest``, ``changed``)."""
    members = F.sort_array(F.collect_list(F.struct("position", "digest", "changed", *more)))
    return (nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block"))
            .agg(members.alias("members")))


def _tiers(nodes: DataFrame, largest: int, label: str, *more: str) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all tiers from the lowest up, and the root (``digest``) of every ``tree``."""
    tiers = [stored(_blocks(nodes, *more), label)]
    while True:
        tops = tiers[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"),
                                _top("members.digest", "size").alias("digest"), F.lit(None).cast("string").alias("changed"))
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return tiers, stored(tops, label)
        tiers.append(stored(_blocks(tops), label))


def _members(blocks: DataFrame, above: DataFrame, *more: str) -> DataFrame:
    """A row per member of every block, with its ``proof`` and the root of its changed version.

    ``above`` has the ``proof`` of each block's top and columns to repeat for the members.
    """
    repeated = [c for c in above.columns if c not in ("position", "proof")]
    listed = ["position", "digest", "changed", *more]
    joined = (blocks.join(above.withColumnRenamed("position", "block"), ["tree", "block"])
              .select(*repeated, "size", "proof", *[F.col(f"members.{c}").alias(c) for c in listed]))
    types = {f.name: f.dataType for f in joined.schema}
    fields = [(c, types[c]) for c in repeated] + [(c, types[c].elementType) for c in listed]
    schema = ", ".join([f"{name} {t.simpleString()}" for name, t in fields] + ["proof array<string>, version_root string"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                levels, above = block_levels(cell["digest"].as_py(), cell["size"].as_py()), cell["proof"].as_py()
                proofs = [steps_up(levels, i) + above for i in range(len(levels[0]))]
                roots = [None if node is None else copied_path(node, proof)
                         for node, proof in zip(cell["changed"].as_py(), proofs)]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.repeat(cell[c], len(proofs)) for c in repeated], *[cell[c].values for c in listed],
                     pa.array(proofs, pa.list_(pa.string())), pa.array(roots, pa.string())],
                    [*repeated, *listed, "proof", "version_root"])
    return joined.mapInArrow(expand, schema)


def _down(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``above``, the tops of the trees with their proofs, carried down to the tops of the lowest blocks."""
    for blocks in reversed(tiers):
        above = _members(blocks, above).select(above.columns)
    return above


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Roots and inclusion proof of every leaf, and the root of its changed version.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` (a digest) and ``changed`` (the digest of the
    changed row, null if it is unchanged); further columns are dropped.  Returns these with
    ``subroot`` (of the source), ``root`` (of all), ``proof`` (from the leaf up, the siblings of
    each level as joined digests, with ``*`` in the place of the node itself) and
    ``version_root`` (null if unchanged).  Null sources form one source, the first; null ids come
    first in theirs, and rows that repeat an id stand next to each other.  No rows give no rows.
    """
    leaves = stored(leaves.select("source", "doc_id", "leaf", "changed"), "leaves")
    placed = in_order(leaves, "source", "doc_id", "leaf", "changed", label="leaves-in-order")
    sources = placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    sources = in_order(sources, "source", label="sources").withColumnRenamed("place", "tree")
    number, largest = sources.agg(F.count("*"), F.max("size")).first()
    named = sources.withColumnRenamed("source", "of_source")
    nodes = placed.join(named, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "tree", "size", (F.col("place") - F.col("first")).alias("position"), F.col("leaf").alias("digest"),
        "changed", "doc_id", "source")
    tiers, subroots = _tiers(nodes, largest or 0, "blocks", "doc_id", "source")
    members = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(number).cast("long").alias("size"),
                              F.col("tree").alias("position"), "digest", "changed")
    upper, top = _tiers(members, number, "source-blocks")
    start = top.select("tree", "position", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("root"))
    of_source = _down(upper, start).select(F.col("position").alias("tree"), "proof", "root")
    above = subroots.select("tree", "position", F.col("digest").alias("subroot")).join(of_source, "tree")
    return _members(tiers[0], stored(_down(tiers[1:], above), "proofs"), "doc_id", "source").select(
        "source", "doc_id", F.col("digest").alias("leaf"), "changed", "subroot", "root", "proof", "version_root")


def siblings(proof: str = "proof") -> Column:
    """All sibling digests of a proof, joined from the leaf up and from left to right."""
    return F.translate(F.array_join(F.col(proof), ""), SELF, "")
