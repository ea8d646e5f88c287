"""Publishing several tables together, so that readers never mix two loads.

Each load of a group writes its tables under names of their own.  One entry in
the properties of the group's namespace says which load is current; changing it
is a single step of the catalog.  Readers go through :func:`read_snapshot`,
which looks that entry up once for all tables they ask for.

A load that fails or stops before the entry changes leaves readers with the
earlier tables, schemas included.  What it left behind is removed by the next
load of the same process that completes.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from sluice import fs
from sluice.operators import sinks as W
from sluice.workspace import ensure_namespace, qualified, quote_ident

CURRENT = "sluice.snapshot"

#: The tables that this process wrote for each load, by namespace and load.
_written: dict[str, dict[str, list[str]]] = {}


def current_snapshot(spark: SparkSession, namespace: str) -> str | None:
    """The id of the load that readers of ``namespace`` see; None before the first one."""
    if not spark.catalog.databaseExists(namespace):
        return None
    described = {row[0]: row[1] for row in spark.sql(f"DESCRIBE NAMESPACE EXTENDED {quote_ident(namespace)}").collect()}
    found = re.search(rf"\({re.escape(CURRENT)},\s*(\w+)\)", described.get("Properties") or "")
    return found and found[1]


def _name(namespace: str, table: str, snapshot: str) -> str:
    return f"{namespace}.{table}__{snapshot}"


def read_snapshot(spark: SparkSession, namespace: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """The named tables as one and the same load left them."""
    snapshot = current_snapshot(spark, namespace)
    if snapshot is None:
        raise LookupError(f"no load of {namespace} has completed")
    return {table: W.read_table(spark, _name(namespace, table, snapshot)) for table in tables}


def publish_snapshot(spark: SparkSession, namespace: str, tables: dict[str, Callable[[], DataFrame]],
                     before_publishing: Callable[[], None] | None = None) -> str:
    """Load all ``tables`` and let readers see them together; returns the id of the load.

    ``tables`` maps each name to a function that reads it.  When one fails, the
    error is raised and readers keep the earlier load.  The load before the new
    one stays for queries that still read it; older ones, and what failed or
    stopped loads of this process left, are removed.
    """
    ensure_namespace(spark, namespace)
    snapshot, earlier = uuid.uuid4().hex[:12], current_snapshot(spark, namespace)
    loads = _written.setdefault(namespace, {})
    loads[snapshot] = []
    for table, read in tables.items():
        name = _name(namespace, table, snapshot)
        W.replace_table(read(), name)
        loads[snapshot].append(name)
    if before_publishing:
        before_publishing()
    spark.sql(f"ALTER NAMESPACE {quote_ident(namespace)} SET PROPERTIES ('{CURRENT}' = '{snapshot}')")
    for load in loads.keys() - {snapshot, earlier}:
        for name in loads.pop(load):
            folder = W.table_location(spark, name)
            spark.sql(f"DROP TABLE IF EXISTS {qualified(*W.split_name(name))}")
            if folder:
                fs.delete_created(spark, folder)
    return snapshot
