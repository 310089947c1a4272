"""Session settings and the shared working folder.

Every job works in UTC (timestamps are epoch microseconds in UTC and session
dates are UTC dates) and writes its tables and reports under the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Read from the session. When none is named, a single-machine session
    (``local`` master) gets a fresh scratch folder; a cluster session raises,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a shared folder for tables, "
            "reports and streaming progress"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without relative parts, as Hadoop names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def workspace_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A stable folder under the shared root for outputs derived from ``source_dir``.

    The same input always maps to the same folder, so reruns replace earlier
    outputs instead of adding new copies.
    """
    tag = hashlib.sha1(qualified_path(spark, source_dir).encode()).hexdigest()[:12]
    base = f"{checkpoint_root(spark)}/marketlens/{tag}"
    return "/".join([base, *parts]) if parts else base


def run_scoped_dir(spark: SparkSession, base: str, name: str) -> str:
    """A new folder name under ``base`` unique to this run, for helper tables."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def remove_run_scoped_dir(spark: SparkSession, path: str) -> None:
    """Delete a helper folder this run created with ``run_scoped_dir``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end; a stopped first write leaves no marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
