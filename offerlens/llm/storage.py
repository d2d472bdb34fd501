"""Reading corpus tables and keeping intermediate results.

Intermediate tables are written to the shared folder of the session, so a lost
executor never forces earlier steps to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import new_run_dir


def table_in(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return the table read back."""
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
