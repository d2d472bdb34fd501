"""Evaluating expensive expressions exactly once per row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: Sequence[str], exprs: Mapping[str, Column]) -> DataFrame:
    """``keep`` columns plus each of ``exprs``, computed once per row.

    Catalyst pushes filters through projections by substituting the
    projected expressions, so a filter on a parsed JSON column would parse
    the text again for every reference.  Producing the values from a
    one-element generator makes them opaque to that rewrite.  The outer form
    avoids the inferred ``size > 0`` filter a plain generator gets.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep, F.inline_outer(packed))
