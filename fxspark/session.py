"""Session helpers: a tuned local session and the shared work folder.

Jobs that write tables or checkpoints need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; the
helpers here read it from the session and only create a private folder when
the setting is absent in a local session.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "fxspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with settings that suit the library.

    AQE coalesces and splits skewed shuffle partitions at run time; the UI is
    off because nothing here needs it; time zone is UTC so date parts and
    run-time stamps do not depend on the machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that all executors can reach.

    Uses ``spark.checkpoint.dir`` when the session names one. Otherwise a
    single-machine session gets a new private folder; on a cluster, where each
    executor would write to its own disk, the missing setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="fxspark-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new sub-folder of the shared root for one run of one job; its first writer creates it."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """(file system, path) as Spark itself resolves ``path``, for questions that no reader answers."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark._jsc.hadoopConfiguration()), named


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; without one it lies on Spark's default file system."""
    system, named = file_system(spark, path)
    return system.makeQualified(named).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``."""
    system, named = file_system(spark, path)
    return system.exists(named)
