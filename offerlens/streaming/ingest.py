"""Continuous ingestion of landed poll files into the offer table.

Landed files hold poll responses (``file_name, line, ts, source_state,
body``); the collector writes each poll whole into one file.  Each
micro-batch is validated and normalized as in the batch job, then:

* polls already ingested by an earlier batch (a file that landed twice)
  are skipped, using a small manifest of ingested polls;
* rejected polls go whole to the quarantine with their reason;
* accepted rows are written to ``(ts_date, batch_id=N)`` partitions.

Every write of batch N replaces only batch N's partitions, so a batch that
is replayed after a failure rewrites the same rows; the checkpoint records
committed files, so a restart continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators import envelope
from offerlens.plans.ingest_jobs import REJECTED_POLLS, SEGMENT_SORT, landed_offers
from offerlens.schema import INGESTED_OFFERS, POLL_RESPONSES
from offerlens.sources.sinks import cluster
from offerlens.sources.tables import TableNotFoundError, read_parquet
from offerlens.streaming.offer_streams import start

MANIFEST = T.StructType([T.StructField("file_name", T.StringType()),
                         T.StructField("status", T.StringType()),
                         T.StructField("batch_id", T.LongType())])


def read_landing_stream(spark: SparkSession, landing: str, max_files_per_batch: int = 8) -> DataFrame:
    """Landed poll files (Parquet) read as a stream with an explicit schema."""
    return (spark.readStream.schema(POLL_RESPONSES)
            .option("maxFilesPerTrigger", int(max_files_per_batch)).parquet(landing))


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    try:
        df = read_parquet(spark, path, schema)
    except TableNotFoundError:
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch_id") < F.lit(int(batch_id)))


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: list[str]) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*extra_partitions, "batch_id").parquet(path))


def ingest_handler(table: str, quarantine: str, manifest: str):
    """``foreachBatch`` handler appending whole accepted polls."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _earlier(spark, manifest, MANIFEST, batch_id).select("file_name")
        judged = envelope.judged_lines(batch.join(seen, "file_name", "left_anti")).persist()
        try:
            _overwrite_batch(envelope.failures(judged), quarantine, batch_id, [])
            rows = landed_offers(judged).withColumn("ts_date", F.to_date("ts"))
            _overwrite_batch(cluster(rows, ["ts_date"], SEGMENT_SORT), table, batch_id, ["ts_date"])
            status = F.when(F.col("failure").isNotNull(), "rejected").otherwise("accepted").alias("status")
            _overwrite_batch(judged.select("file_name", status).distinct(), manifest, batch_id, [])
        finally:
            judged.unpersist()
    return handle


def ingest_poll_stream(spark: SparkSession, landing: str, root: str,
                       trigger: str = "available_now", max_files_per_batch: int = 8) -> StreamingQuery:
    """Starts continuous ingestion from ``landing`` into ``root``/offers
    (quarantine and manifest beside it, checkpoint in ``root``/checkpoint)."""
    handler = ingest_handler(f"{root}/offers", f"{root}/rejected", f"{root}/manifest")
    return start(read_landing_stream(spark, landing, max_files_per_batch), handler,
                 f"{root}/checkpoint", trigger)


def read_stream_table(spark: SparkSession, root: str) -> DataFrame:
    """The offer rows ingested by the stream."""
    return read_parquet(spark, f"{root}/offers", INGESTED_OFFERS).select(*INGESTED_OFFERS.fieldNames())


def read_stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Polls the stream quarantined, with their reason."""
    return read_parquet(spark, f"{root}/rejected", REJECTED_POLLS)
