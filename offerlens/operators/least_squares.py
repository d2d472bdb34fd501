"""Least squares over attributes with many values.

A fit on categories has one unknown per distinct value, so its matrix is wide but nearly
empty: two values meet only if some row has both.  Spark sums up, per pair of values,
how many rows have them; this table is the matrix of the normal equations.  Conjugate
gradients solve them by multiplying that table with vectors of one number per value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries of the matrix (24 bytes each) that the Spark driver may hold.
MAX_LOCAL_ENTRIES = 4_000_000
TOLERANCE = 1e-13


def category_key(name: str) -> Column:
    """Text that tells an attribute's value from all others, NULL included."""
    value = F.col(name)
    return F.when(value.isNull(), F.lit(name)).otherwise(F.concat(F.lit(f"{name}="), value.cast("string")))


def conjugate_gradients(multiply: Callable[[np.ndarray], np.ndarray], target: np.ndarray,
                        diagonal: np.ndarray, tolerance: float = TOLERANCE) -> np.ndarray:
    """A solution of ``multiply(x) = target`` for a symmetric matrix without negative eigenvalues.

    The matrix may be singular as long as a solution exists.  Steps are scaled by its ``diagonal``.
    """
    solution, rest = np.zeros_like(target), target.copy()
    scale = np.where(diagonal > 0, 1 / np.where(diagonal > 0, diagonal, 1), 0)
    scaled = scale * rest
    direction, size = scaled, rest @ scaled
    enough = size * tolerance ** 2
    for _ in range(20 * len(target) + 100):
        if size <= enough:
            break
        image = multiply(direction)
        curve = direction @ image
        if curve <= 0:
            break
        solution += size / curve * direction
        rest -= size / curve * image
        scaled = scale * rest
        size, before = rest @ scaled, size
        direction = scaled + size / before * direction
    return solution


def _multiplier(entries: DataFrame, unknowns: int, max_local: int) -> Callable[[np.ndarray], np.ndarray]:
    """Product of the matrix (``i``, ``j``, ``value``) with a vector: by numpy if it is
    small enough, else by one Spark job per product."""
    if entries.count() <= max_local:
        held = entries.toPandas()
        i, j, value = held["i"].to_numpy(), held["j"].to_numpy(), held["value"].to_numpy()
        return lambda v: np.bincount(i, value * v[j], unknowns)

    def multiply(v: np.ndarray) -> np.ndarray:
        shared = entries.sparkSession.sparkContext.broadcast(v)

        def part(batches):
            for b in batches:
                sums = (b["value"] * shared.value[b["j"]]).groupby(b["i"]).sum()
                yield pd.DataFrame({"i": sums.index, "value": sums.to_numpy()})
        product = np.zeros(unknowns)
        sums = entries.mapInPandas(part, "i long, value double").groupBy("i").agg(F.sum("value").alias("value")).toPandas()
        product[sums["i"].to_numpy()] = sums["value"].to_numpy()
        shared.unpersist()
        return product
    return multiply


@dataclass
class LinearFit:
    """A fitted sum of one weight per category value and one per number."""
    categories: Sequence[str]
    weights: DataFrame          # key, weight
    slopes: dict[str, float]
    centres: dict[str, float]
    intercept: float

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the fitted value as column ``name``; category values never seen weigh 0."""
        fitted = F.lit(self.intercept)
        for number, slope in self.slopes.items():
            fitted = fitted + F.lit(slope) * (F.col(number) - F.lit(self.centres[number]))
        out = rows
        for category in self.categories:
            weight = f"_weight_{category}"
            of = self.weights.select(F.col("key").alias(f"_key_{category}"), F.col("weight").alias(weight))
            out = out.join(of, category_key(category) == F.col(f"_key_{category}"), "left").drop(f"_key_{category}")
            fitted = fitted + F.coalesce(weight, F.lit(0.0))
        return out.withColumn(name, fitted).drop(*[f"_weight_{c}" for c in self.categories])


def fit_least_squares(rows: DataFrame, target: Column, numbers: Sequence[str], categories: Sequence[str],
                      max_local: int = MAX_LOCAL_ENTRIES) -> LinearFit | None:
    """Ordinary least squares of ``target`` on an intercept, ``numbers`` and ``categories``.

    Every distinct value of a category has a weight, NULL included.  Attributes may determine
    each other: weights are then not unique, but fitted values are.  ``target`` and the numbers must
    not be NULL.  Rows are first summed up per combination of categories.  The Spark driver holds one number
    per distinct value, and the matrix only up to ``max_local`` entries.  No rows give None.
    """
    spark = rows.sparkSession
    # Around their means, numbers and target lose no digits in the sums of squares.
    measured = ["_target", *numbers]
    rows = rows.select(*categories, *numbers, target.alias("_target"))
    centre = rows.agg(*[F.avg(c).alias(c) for c in measured]).first().asDict()
    if centre["_target"] is None:
        return None
    centred = rows.select(*[category_key(c).alias(c) for c in categories],
                          *[(F.col(c) - F.lit(centre[c])).alias(c) for c in measured])
    products = {(a, b): F.sum(F.col(a) * F.col(b)) for k, a in enumerate(measured) for b in measured[k:] if b != "_target"}
    cells = centred.groupBy(*categories).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), *[F.sum(c).alias(c) for c in measured],
        *[total.alias(f"{a}*{b}") for (a, b), total in products.items()]).persist()
    try:
        keys = cells.select(F.explode(F.array(*categories)).alias("key")).distinct().toPandas()["key"].sort_values()
        first = len(numbers)
        unknowns = first + len(keys)
        known = spark.createDataFrame(pd.DataFrame({"key": keys, "id": np.arange(first, unknowns)}), "key string, id long")
        held = cells
        for c in categories:
            held = held.join(known.select(F.col("key").alias(c), F.col("id").alias(f"_id_{c}")), c)
        ids = [F.col(f"_id_{c}") for c in categories]

        def entry(i, j, value) -> Column:
            return F.struct(i.cast("long").alias("i"), j.cast("long").alias("j"), value.alias("value"))

        nth = {c: F.lit(k) for k, c in enumerate(numbers)}
        target_of = F.lit(-1)  # Column of the right-hand side, beside those of the matrix.
        pairs = [entry(a, b, F.col("_n")) for a in ids for b in ids]
        pairs += [entry(a, target_of, F.col("_target")) for a in ids]
        for c in numbers:
            pairs += [entry(a, nth[c], F.col(c)) for a in ids] + [entry(nth[c], a, F.col(c)) for a in ids]
        for a, b in products:
            value = F.col(f"`{a}*{b}`")
            if a == "_target":
                pairs.append(entry(nth[b], target_of, value))
            else:
                pairs += [entry(nth[a], nth[b], value)] + ([entry(nth[b], nth[a], value)] if a != b else [])
        entries = (held.select(F.inline(F.array(*pairs))).groupBy("i", "j").agg(F.sum("value").alias("value"))).persist()
        try:
            right, diagonal = np.zeros(unknowns), np.zeros(unknowns)
            for out, at in ((right, F.col("j") == -1), (diagonal, F.col("j") == F.col("i"))):
                column = entries.where(at).toPandas()
                out[column["i"].to_numpy()] = column["value"].to_numpy()
            solved = conjugate_gradients(_multiplier(entries.where("j >= 0"), unknowns, max_local), right, diagonal)
        finally:
            entries.unpersist()
    finally:
        cells.unpersist()
    weights = spark.createDataFrame(pd.DataFrame({"key": keys, "weight": solved[first:]}), "key string, weight double")
    return LinearFit(categories, weights, dict(zip(numbers, map(float, solved))), centre, centre["_target"])
