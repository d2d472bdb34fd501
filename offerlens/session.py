"""Session settings and shared scratch space.

Reports assume a UTC session with ANSI semantics and adaptive execution on.
Jobs that write (ingest, rollups, exports, streams) place their output under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Valid JSON may repeat a key; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Fixed when the session starts: no web UI (the jobs report through their
# results and Spark's event log, not a served page).
STARTUP_CONF = {"spark.ui.enabled": "false"}


def build_session(master: str | None = None, app_name: str = "offerlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_CONF, **RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the library depends on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and exports written by jobs.

    Uses ``spark.checkpoint.dir`` as configured for the cluster.  Only when it
    is unset (a local session, as in tests) is a fresh local folder created
    and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerlens-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the scratch root for one job run.

    Spark creates the folder when it first writes there.
    """
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
