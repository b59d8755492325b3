"""Session settings and the shared work folder.

The engine expects a UTC session with adaptive execution on. Jobs that keep state
between runs (incremental loads, stream checkpoints) or cut lineage keep it under
the shared folder the cluster names in ``spark.checkpoint.dir``; they never fall
back to a machine-local temporary folder.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Stream deduplication keeps every distinct record seen; RocksDB holds that state on
# local disk, within a fixed share of memory, and saves only what a batch changed.
STREAM_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings the plans are written for. Adaptive execution re-plans at runtime:
# it coalesces small shuffle partitions, converts joins whose measured side is
# small into broadcast joins, and splits skewed sort-merge join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    **STREAM_STATE_CONF,
}


def build_session(app_name: str = "ledgerloom", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


class WorkDirUnset(RuntimeError):
    """Neither ``spark.checkpoint.dir`` nor a SparkContext checkpoint folder is set."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) and makes
    sure ``DataFrame.checkpoint`` writes there too.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise WorkDirUnset("set spark.checkpoint.dir to a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder for job state named by ``parts``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)
    return os.path.join(base, "ledgerloom", *parts)
