"""Session settings and the shared work area.

Jobs that write intermediate tables or checkpoints put them below the
folder named by ``spark.checkpoint.dir``: on a cluster that is a shared
file system every executor can reach, never a machine-local folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: epoch conversions and dates are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
            "(for example a cloud bucket or HDFS path) before running jobs"
        )
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def partition_names(spark: SparkSession, path: str, levels: int = 1) -> list[str]:
    """Partition folders of a table, such as ``day=2025-10-07`` (empty if absent)."""
    fs, root = _hadoop_path(spark, path)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "/".join(["*=*"] * levels))
    found = [str(status.getPath()) for status in fs.globStatus(pattern) or []]
    return ["/".join(name.split("/")[-levels:]) for name in found]


@contextmanager
def read_size(spark: SparkSession, n_bytes: int):
    """Within this block a task reads at most about ``n_bytes`` of files, or one row group."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def scratch(spark: SparkSession, label: str = "scratch"):
    """A scratch folder in the shared area, removed after successful use.

    Only the folder created here is ever removed. After an error it stays, as it
    may hold the only complete copy of rows whose table was being replaced; the
    error says where.
    """
    path = new_work_dir(spark, label)
    try:
        yield path
    except Exception as error:
        error.add_note(f"rows written before the error are kept in {path}")
        raise
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
