"""Spark session settings and the shared scratch area used by writing jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution for
# runtime coalescing and skew splitting, and Arrow for the Python steps.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # A response body with a repeated key still parses; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the materialised frame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# SQL settings the results depend on: UTC calendar dates and timestamp literals, and response
# bodies with repeated keys still parsing. Applied to any session a job reads through.
# Spark 4.1 can take the union of two tables dealt by the same columns for dealt by them itself, and then
# splits groups of a later aggregation or window; a union of requests and history showed it.
RESULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.unionOutputPartitioning": "false",
}


def apply_result_conf(spark: SparkSession) -> None:
    """Set the settings results depend on, if the session has others."""
    for key, value in RESULT_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "shelfsignals",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings applied.

    ``checkpoint_dir`` is only used when the cluster has not named one in
    ``spark.checkpoint.dir`` already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in BASE_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``fallback`` only if none is set."""
    current = _named_checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if fallback is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors")
        # A local-mode session runs on one machine, so its own temp area is shared.
        fallback = tempfile.mkdtemp(prefix="shelfsignals-ckpt-")
    spark.sparkContext.setCheckpointDir(fallback)
    return _named_checkpoint_dir(spark).rstrip("/")


def _named_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; a local-mode session without
    it gets a private temp folder.
    """
    return ensure_checkpoint_dir(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared scratch root for one run of ``job``.

    Writing jobs keep their tables here, so two runs never share state.
    """
    return os.path.join(scratch_root(spark), "shelfsignals", f"{job}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
