"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage or stage tables write below the folder the cluster names
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a private temporary folder (as in tests); on a cluster the setting must be
present, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Streaming state kept in RocksDB on local disk (checkpointed to the shared
# folder), so per-request and per-hour state need not fit in executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "petrolens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for these jobs (AQE on, UTC, UI off, RocksDB
    streaming state).

    ``master`` and ``shuffle_partitions`` are left to the cluster defaults when
    not given.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A
    local-mode session without one gets a fresh temporary folder, registered
    as the context's checkpoint dir; a cluster session without one is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="petrolens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the work root for one run."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def local_path(path: str) -> str:
    """``path`` without a ``file:`` scheme, for the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path
