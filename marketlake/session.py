"""Session set-up and the shared locations jobs write to.

Jobs never invent machine-local folders: tables go under the session's warehouse
directory and streaming progress under the cluster's `spark.checkpoint.dir` when it is
set, both of which name shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less times are never shifted by a session zone,
# invalid casts raise instead of yielding NULL, and adaptive execution re-plans joins,
# coalesces small shuffle partitions and splits skewed ones from runtime statistics.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app: str = "marketlake",
    shuffle_partitions: int | None = None,
    warehouse_dir: str | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job settings; the web UI stays off.

    Without `master` and `shuffle_partitions` the settings of the cluster or of
    spark-submit stand.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if warehouse_dir:
        conf["spark.sql.warehouse.dir"] = warehouse_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the session's warehouse directory."""
    return f"{warehouse_root(spark)}/marketlake-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """The cluster's checkpoint folder (`spark.checkpoint.dir`), else `fallback`."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (configured or fallback).rstrip("/")
