"""Small file-system helpers that work on any Hadoop-compatible store.

They go through the session's Hadoop configuration, so the same code handles
local folders in tests and object stores on a cluster.  Deletion is only ever
applied by callers to folders they created themselves in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def delete_created(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this run created (no-op when absent)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
