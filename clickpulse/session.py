"""Spark session settings the jobs rely on, and where jobs keep their files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "clickpulse",
                  shuffle_partitions: int | None = None, rocksdb_state: bool = True) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Event times are instants and every report is defined in UTC, so the
    session time zone is pinned.  AQE stays on so shuffle partitions are
    coalesced and skewed join partitions are split at run time.  Streaming
    state of the product and session rollups never expires, so it is kept in
    RocksDB (on local disk, checkpointed to the shared folder) rather than on
    the JVM heap; a checkpoint keeps the provider it was started with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Text timestamps in the event log and the output topics carry no zone and
    are defined as UTC, and date buckets are UTC dates.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the directory
    set with ``SparkContext.setCheckpointDir``).  Only a local-mode session
    without one gets a fresh scratch folder; on a cluster a machine-local
    folder would not survive the loss of an executor, so the setting is
    required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    scratch = tempfile.mkdtemp(prefix="clickpulse-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
