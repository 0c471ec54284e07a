"""Write-once intermediate tables and resumable published outputs.

Jobs that feed several later jobs (the area dimension, the cleaned series, the
cleaned crosswalk, the demographic table) are written once as Parquet and read
back, which cuts lineage and lets later jobs start from the stored result.
The storage root comes from the cluster's ``spark.checkpoint.dir`` setting, a
folder every executor can reach; nothing is kept on a machine-local path.

A table counts as present only when Spark's job commit wrote its ``_SUCCESS``
marker.  A stopped run therefore leaves either a complete table or one that
the next run overwrites, never a half-written table that is taken as done.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

import areapulse


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all executors "
        "(for example an object-store or HDFS path)"
    )


def digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Digest of the library's source files: outputs of other code versions are never resumed."""
    root = os.path.dirname(os.path.abspath(areapulse.__file__))
    h = hashlib.sha1(areapulse.__version__.encode())
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode() + f.read())
    return h.hexdigest()[:16]


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.Lock())


def modified(spark: SparkSession, path: str) -> int | None:
    """When the file or folder ``path`` was last changed, in milliseconds; None if it is not there."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else None


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the finished table ``path``, written by this application for itself alone, removed when it ends."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    return modified(spark, path) is not None


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Length of all files below ``path``."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(jpath).getLength()


class Workspace:
    """A folder of named Parquet tables, each written at most once per workspace.

    Tables finished before ``since`` (milliseconds) are out of date and written again.
    """

    def __init__(self, spark: SparkSession, root: str, since: int = 0):
        self.spark = spark
        self.since = since
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, key: str) -> "Workspace":
        """Workspace private to this Spark application and these inputs."""
        app = spark.sparkContext.applicationId
        return cls(spark, f"{checkpoint_root(spark)}/areapulse/session-{app}/{digest(key)}")

    @classmethod
    def for_run(cls, spark: SparkSession, key: str) -> "Workspace":
        """Workspace that outlives the application, so a stopped run can resume."""
        return cls(spark, f"{checkpoint_root(spark)}/areapulse/runs/{digest(key + '|' + code_fingerprint())}")

    @classmethod
    def for_tables(cls, spark: SparkSession, location: str) -> "Workspace":
        """Workspace for tables that later files from the same place are merged into."""
        return cls(spark, f"{checkpoint_root(spark)}/areapulse/keyed/{digest(location)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        finished = modified(self.spark, f"{self.path(name)}/_SUCCESS")
        return finished is not None and finished >= self.since

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return table ``name``, building and writing it first if it is not complete.

        The table comes back with a broadcast hint when it passes the size
        check of ``broadcast_if_small``, so every join that uses it as the
        small side decides the same way.  Files longer than the bound settle
        the matter without a read.
        """
        from areapulse.operators.joins import BROADCAST_MAX_BYTES, broadcast_if_small

        with _lock(self.path(name)):
            if not self.has(name):
                build().write.mode("overwrite").parquet(self.path(name))
        table = self.read(name)
        return table if stored_bytes(self.spark, self.path(name)) > BROADCAST_MAX_BYTES else broadcast_if_small(table)

    def step(self, df: DataFrame) -> DataFrame:
        """Write ``df`` under a name of its own and read it back, which cuts the lineage of an iteration.

        The table is removed when the application ends.
        """
        path = self.path(f"steps/{uuid.uuid4().hex}")
        df.write.parquet(path)
        remove_at_exit(self.spark, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def text_table(self, name: str, build: Callable[[], DataFrame], sep: str = ",") -> str:
        """Write ``name`` once as delimited text with a header; return its folder."""
        from areapulse.sources.tables import write_delimited

        with _lock(self.path(name)):
            if not self.has(name):
                write_delimited(build(), self.path(name), sep)
        return self.path(name)
