"""Spark session settings and shared-folder helpers.

Every job here is expressed with DataFrames; these helpers only pick
settings that suit the workload (adaptive execution for skewed device keys,
UTC session clock so that epoch arithmetic is unambiguous) and locate the
shared folder in which jobs materialise intermediate tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins from runtime
# sizes (broadcasting only a side whose materialised size is under the
# threshold) and splits skewed shuffle partitions of hot devices.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesced partitions may be small: parsing and decoding are CPU-bound, so small
    # inputs still spread over all cores.  Large inputs coalesce to far bigger partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpointed intermediate data is removed once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that materialise tables or keep streaming progress write below it,
    so that the data survive the loss of any executor.  On a cluster the
    setting must be present.  A local-mode session without one (a single
    machine, as in tests) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        d = tempfile.mkdtemp(prefix="wardflow-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return str(d).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/wardflow/{name}-{uuid.uuid4().hex[:12]}"
