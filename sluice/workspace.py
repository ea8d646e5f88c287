"""Shared folders and catalog namespaces used by the ingestion jobs.

Every job that writes files (staged tables, exports, stream checkpoints) puts
them under one root: the cluster-wide ``spark.checkpoint.dir``.  On a cluster
that folder is shared storage, so executors and the driver all see it.  Only
when the session has none (a local test session) is a private temporary
folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared working folder of this session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="sluice-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder name under the work root (not created)."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def to_local(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    return f"{quote_ident(namespace)}.{quote_ident(table)}"


def ensure_namespace(spark: SparkSession, namespace: str) -> str:
    """Create ``namespace`` when missing (under the work root) and return its location."""
    if not spark.catalog.databaseExists(namespace):
        location = f"{work_root(spark)}/warehouse/{namespace}.db"
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(namespace)} LOCATION '{location}'"
        )
    rows = spark.sql(f"DESCRIBE NAMESPACE {quote_ident(namespace)}").collect()
    info = {r[0]: r[1] for r in rows}
    return info.get("Location", f"{work_root(spark)}/warehouse/{namespace}.db").rstrip("/")
