"""Tables that are replaced as a whole.

A new version is written beside the old one and counts only once its number is appended to the table's
list of versions.  Readers therefore see either the old table or the new one, also if a
job fails halfway, and nothing is ever deleted; drop old version folders when no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.sources.sinks import append_partitioned
from offerlens.sources.tables import TableNotFoundError, read_parquet

VERSIONS = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType())])


def _newest(spark: SparkSession, table: str) -> tuple[int, str] | None:
    try:
        versions = read_parquet(spark, f"{table}/versions", VERSIONS)
    except TableNotFoundError:
        return None
    return versions.agg(F.max(F.struct("number", "folder"))).first()[0]


def replace_table(df: DataFrame, table: str, partition_cols: Sequence[str] = (), sort_cols: Sequence[str] = (),
                  options: Mapping[str, str] | None = None) -> None:
    """Make ``df`` the whole content of ``table``."""
    spark = df.sparkSession
    folder = uuid.uuid4().hex
    append_partitioned(df, f"{table}/{folder}", partition_cols, sort_cols, options)
    newest = _newest(spark, table)
    (spark.createDataFrame([(newest[0] + 1 if newest else 1, folder)], VERSIONS)
     .coalesce(1).write.mode("append").parquet(f"{table}/versions"))


def current_folder(spark: SparkSession, table: str) -> str:
    """Where the newest version of ``table`` is stored."""
    newest = _newest(spark, table)
    if newest is None:
        raise TableNotFoundError(f"no table at {table}")
    return f"{table}/{newest[1]}"


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest version of ``table``."""
    return read_parquet(spark, current_folder(spark, table), schema).select(*schema.fieldNames())
