"""Import of older history exported as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.barrier import evaluate_once
from offerlens.functions.timestamps import parse_iso_ts
from offerlens.schema import SNAPSHOT_FIELDS


def type_history(export: DataFrame) -> DataFrame:
    """Adds ``parsed_ts`` (UTC) to an export whose ``ts`` is ISO text,
    parsed once per row (filters on it do not repeat the parse)."""
    return evaluate_once(export, export.columns, {"parsed_ts": parse_iso_ts(F.col("ts"))})


def conform(df: DataFrame) -> DataFrame:
    """The snapshot columns in order, missing ones as typed NULLs."""
    present = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in SNAPSHOT_FIELDS])


def import_history(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows).  Typed rows have a parsed ``ts`` and
    NULL ``verified``, ``deverified`` and ``availability_state``; rows whose
    ts is empty, malformed or impossible are quarantined with a reason."""
    typed = type_history(export)
    good = conform(typed.where(F.col("parsed_ts").isNotNull())
                   .drop("ts").withColumnRenamed("parsed_ts", "ts"))
    bad = (typed.where(F.col("parsed_ts").isNull()).drop("parsed_ts")
           .withColumn("reason", F.lit("unparsable_ts")))
    return good, bad
