"""Small file-system questions about stored tables, answered through Hadoop's FileSystem
so they work on any storage the cluster mounts (HDFS, object stores, local disk)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker is present)."""
    return exists(spark, os.path.join(path, "_SUCCESS"))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not exists(spark, path):
        return []
    fs, p = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


# Written next to every folder this library writes; only such folders are ever replaced.
OWNER_MARKER = "_ROWAUDIT"


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent, was written by this library (it carries the marker), or
    holds nothing but hidden entries, as an aborted earlier write leaves it."""
    if not exists(spark, path) or exists(spark, os.path.join(path, OWNER_MARKER)):
        return
    fs, p = _fs_path(spark, path)
    visible = [s.getPath().getName() for s in fs.listStatus(p)
               if not s.getPath().getName().startswith(("_", "."))]
    if visible:
        raise RuntimeError(f"refusing to replace {path}: it was not written by rowaudit")


def mark_owned(spark: SparkSession, path: str) -> None:
    """Leave the ownership marker in a folder this library has just written."""
    fs, p = _fs_path(spark, os.path.join(path, OWNER_MARKER))
    fs.create(p, True).close()


def run_key(tables_dir: str) -> str:
    """A short stable name for one input folder, so state of different inputs never mixes."""
    return hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
