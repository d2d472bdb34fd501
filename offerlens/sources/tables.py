"""Readers for the tables the library works on.

Every reader passes an explicit schema, so files are never sampled for
inference and a column missing from older files reads as NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.schema import LEGACY_EXPORT, LISTING_DUMP, OFFERS, POLL_RESPONSES
from offerlens.session import apply_session_conf


class TableNotFoundError(FileNotFoundError):
    """Raised when a table folder or file does not exist."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``name.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail clearly if absent.

    Reports compute UTC dates and hours, so reading pins the session's SQL
    settings (UTC time zone, ANSI, adaptive execution) first.
    """
    apply_session_conf(spark)
    try:
        df = spark.read.schema(schema).parquet(path)
        _ = df.schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise TableNotFoundError(f"no table at {path}") from exc
        raise
    return df


def read_offers(spark: SparkSession, path: str) -> DataFrame:
    """The offer snapshot table at ``path`` (file or partitioned folder)."""
    return read_parquet(spark, path, OFFERS)


def read_poll_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed poll responses at ``path``."""
    return read_parquet(spark, path, POLL_RESPONSES)


# Request order of the three state lines within one landed poll.
STATE_LINES = {"available": 1, "rented": 2, "unavailable": 3}


def read_landed_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Landed poll files in JSON-lines form (one line per state request with
    ``ts``, ``source_state`` and ``body``) as poll responses: ``file_name``
    is the file's path and ``line`` the request order of its state."""
    apply_session_conf(spark)
    schema = T.StructType([f for f in POLL_RESPONSES.fields if f.name not in ("file_name", "line")])
    raw = spark.read.schema(schema).json(path)
    state = F.lower(F.trim(F.col("source_state")))
    # Lines of unknown states must not share a number, or all but one would count as repeats.
    other = (F.pmod(F.xxhash64("source_state", "body"), F.lit(1 << 30)) + 10).cast("int")
    line = F.coalesce(*[F.when(state == k, F.lit(v)) for k, v in STATE_LINES.items()], other)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), line.alias("line"),
                      "ts", "source_state", "body")


def read_listing_dump(spark: SparkSession, path: str) -> DataFrame:
    """Unfiltered market listing dumps at ``path``."""
    return read_parquet(spark, path, LISTING_DUMP)


def read_legacy_export(spark: SparkSession, path: str) -> DataFrame:
    """An older text export of offer snapshots at ``path``."""
    return read_parquet(spark, path, LEGACY_EXPORT)


def offers_in(spark: SparkSession, folder: str) -> DataFrame:
    """The ``offer_snapshots`` table of a data folder."""
    return read_offers(spark, table_path(folder, "offer_snapshots"))
