"""Checks of vector columns shared by the vector operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: str) -> Column:
    """Whether a vector is there, has components, and all are finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))
