"""Spark session settings that the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every flowgauge job expects: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion), UTC session time and no web UI.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording Python call sites on every Column costs milliseconds per call,
    # which dominates building the wide (84-column) plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "flowgauge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with flowgauge's settings.

    On a cluster pass no master and let spark-submit decide; `conf` overrides
    the defaults (for example `spark.sql.shuffle.partitions`).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    A cluster names a folder every executor can reach.  Only a local session
    without that setting gets a fresh folder of its own.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        # spark.checkpoint.dir is a static setting; the context's folder is
        # what checkpoint() uses, so only that is set.
        current = tempfile.mkdtemp(prefix="flowgauge-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name nobody uses yet, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise `df` into the shared checkpoint folder and return it.

    Used between the rounds of iterative jobs so that a lost executor
    recomputes from the last checkpoint, not from the first scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_test_session(partitions: int = 8) -> SparkSession:
    """A local session for tests and examples."""
    spark = build_session(master=f"local[{os.cpu_count() or 4}]", app_name="flowgauge-local",
                          conf={"spark.sql.shuffle.partitions": str(partitions),
                                "spark.driver.memory": "8g"})
    checkpoint_dir(spark)
    return spark
