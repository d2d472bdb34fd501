"""Vector search and vector groups against plain matrix products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm import top_k, vector_groups
from offerlens.llm.top_k import exact_top_k
from offerlens.llm.vector_groups import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, component_id int"
ODD = [None, [], [0.0] * 8, [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [1.0, 2.0]]


def made_up(n: int, d: int = 8, copies: int = 0) -> list:
    rng = np.random.default_rng(n)
    rows = rng.standard_normal((n, d))
    rows[n // 2:] = rows[:n - n // 2] + 0.05 * rng.standard_normal((n - n // 2, d))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return [r.tolist() for r in rows.astype(np.float32)] + [rows[0].astype(np.float32).tolist()] * copies + ODD


@pytest.mark.parametrize("components", [1 << 21, 800])
def test_top_k_equals_full_sort(spark, monkeypatch, components):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", components)
    monkeypatch.setattr(top_k, "QUERY_COMPONENTS", components // 20)
    rows = made_up(700, copies=40)
    found = exact_top_k(spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], SCHEMA), F.col("vec_id") % 50 == 0)
    usable = {i: np.floor(256 * np.array(v, dtype=np.float64)).astype(int) for i, v in enumerate(rows)
              if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("ordinary", [60, 0])
def test_top_k_scores_large_components_exactly(spark, ordinary):
    rng = np.random.default_rng(5)
    large = [[2.0**23, 1.0], [-3.0e9, 0.5], [2.0**40, -2.0**40], [3.0e38, 1.0], [-3.0e38, 2.0], [1.0e30, 1.0e30]]
    rows = rng.standard_normal((ordinary, 2)).astype(np.float32).tolist() + large
    found = exact_top_k(spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], SCHEMA), F.lit(True))
    whole = [[math.floor(256 * float(np.float32(x))) for x in v] for v in rows]
    expected = set()
    for q, asked in enumerate(whole):
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(asked, v)))), i)
                        for i, v in enumerate(whole) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_k_of_empty_and_single_tables(spark):
    one = spark.createDataFrame([(50, [1.0, 2.0], 1)], SCHEMA)
    assert exact_top_k(one, F.lit(True)).count() == 0
    assert exact_top_k(one.where("false"), F.lit(True)).count() == 0


def plain_links(rows, threshold=0.95):
    usable = [i for i, v in enumerate(rows) if v and len(v) == 8
              and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    units = np.array([rows[i] for i in usable], dtype=np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = np.triu(units @ units.T >= threshold, 1)
    return [(usable[i], usable[j]) for i, j in zip(*np.nonzero(near))]


def test_vector_groups_find_the_links(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "PART_ROWS", 300)
    monkeypatch.setattr(vector_groups, "LEAF_ROWS", 40)
    monkeypatch.setattr(vector_groups, "COUNTED_TOGETHER", 7)
    rows = made_up(1_500, copies=60)
    links = plain_links(rows)
    degree, group = [0] * len(rows), list(range(len(rows)))
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], SCHEMA)
    found = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links <= degree[i] for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.97 * sum(degree)
    same = sum(found[i].component_id == group[i] for i in found)
    assert same >= 0.97 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_a_large_group_of_near_copies_is_shared_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "PART_ROWS", 100)
    monkeypatch.setattr(vector_groups, "COUNTED_TOGETHER", 100)
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((1_800, 16))
    rows[::3] = rows[0] + 0.07 * rng.standard_normal((600, 16))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], SCHEMA)
    grouped, together = type(frame.groupBy()), []
    apply = grouped.applyInPandas

    def measured(self, *args):
        together.append(self.count().agg(F.max("count")).first()[0])
        return apply(self, *args)

    monkeypatch.setattr(grouped, "applyInPandas", measured)
    found = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    assert max(together) <= 300
    assert {found[i].component_id for i in range(0, 1_800, 3)} == {0}
    units = rows[::3] / np.linalg.norm(rows[::3], axis=1, keepdims=True)
    near = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i in range(0, 1_800, 3)] == near.tolist()


def test_vector_groups_of_an_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
