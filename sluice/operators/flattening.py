"""Nested documents as flat tables that reports can join.

Each collection becomes a main table with one row per document, and a child
table for every array with one row per element.  Objects are flattened into
columns named by their keys (``address.city``).  Child rows carry the id of
their document, the positions of their parent row and their own position, so
every value can be put back in its place.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice import fs
from sluice.operators import documents as D
from sluice.operators import ingest as I
from sluice.operators import sinks as W
from sluice.workspace import new_folder

#: Columns that link the rows of the tables of one collection.
DOCUMENT, PARENT, POSITION = "_document", "_parent", "_position"

#: The column of array elements that are no objects.
VALUE = "value"

_TYPES = {key: kind.simpleString() for key, kind in D.WRAPPERS.items()}
_ROWS = "array<struct<table_path:string,place:array<int>,cells:array<struct<name:string,type:string,text:string>>>>"


class _Fraction(str):
    """A number with a fraction or exponent, as it is written in the document."""


def _scalar(value) -> tuple[str, str]:
    """The Spark type of a single value, and its text."""
    if isinstance(value, bool):
        return "boolean", str(value).lower()
    if isinstance(value, int):
        return "bigint" if -(1 << 63) <= value < 1 << 63 else "string", str(value)
    if isinstance(value, dict):  # an export wrapper
        (key, inner), = value.items()
        return _TYPES[key], inner if isinstance(inner, str) else json.dumps(inner)
    return "double" if isinstance(value, _Fraction) else "string", str(value)


def _cells(value, name: str) -> Iterator[tuple[str, object]]:
    """The values and arrays below ``value``, each with its keys joined by dots."""
    wrapper = isinstance(value, dict) and len(value) == 1 and next(iter(value)) in _TYPES
    if isinstance(value, dict) and not wrapper:
        for key, inner in value.items():
            yield from _cells(inner, f"{name}.{key}" if name else key)
    elif value is not None and not (wrapper and None in value.values()):
        yield name, value


def _flat_rows(value, path: str, place: list[int]) -> Iterator[dict]:
    cells, children = {}, []
    for name, inner in _cells(value, ""):
        if isinstance(inner, list):
            below = f"{path}.{name}" if path and name else path + name
            children += [(element, f"{below}[]", [*place, n]) for n, element in enumerate(inner)]
            continue
        name = name or VALUE
        while name in cells:  # the keys "a.b" and "a", "b" make the same name
            name += "_"
        cells[name] = _scalar(inner)
    yield {"table_path": path, "place": place, "cells": [{"name": n, "type": t, "text": x} for n, (t, x) in cells.items()]}
    for child in children:
        yield from _flat_rows(*child)


def _flatten_bodies(bodies: pd.Series) -> pd.Series:
    return pd.Series([list(_flat_rows(json.loads(body, parse_float=_Fraction), "", [])) for body in bodies], dtype=object)


def flat_rows(docs: DataFrame) -> DataFrame:
    """The rows of all flat tables of ``docs`` (collection, doc_id, body), with their values as typed text."""
    rows = F.pandas_udf(_flatten_bodies, _ROWS)("body")
    return docs.select("collection", "doc_id", F.explode(rows).alias("row")).select("collection", "doc_id", "row.*")


def distinct_names(wanted: dict[str, str], taken: Iterable[str] = ()) -> dict[str, str]:
    """Number the wanted names that are equal when case is ignored, since tables and columns must differ."""
    used, chosen = {name.lower() for name in taken}, {}
    for key, name in sorted(wanted.items()):
        free, n = name, 2
        while free.lower() in used:
            free, n = f"{name}_{n}", n + 1
        used.add(free.lower())
        chosen[key] = free
    return chosen


def _common_type(types: Iterable[str]) -> str:
    types = set(types)
    return types.pop() if len(types) == 1 else "double" if types == {"bigint", "double"} else "string"


def _table(rows: DataFrame, columns: dict[str, str], is_child: bool) -> DataFrame:
    """One flat table; ``columns`` maps its column names to their types."""
    links = [F.col("doc_id").alias(DOCUMENT)]
    if is_child:
        links += [F.slice("place", 1, F.size("place") - 1).alias(PARENT), F.element_at("place", -1).alias(POSITION)]
    texts = F.map_from_entries(F.transform("cells", lambda cell: F.struct(cell["name"], cell["text"])))
    names = distinct_names({name: name for name in columns}, (DOCUMENT, PARENT, POSITION))
    return rows.withColumn("texts", texts).select(*links, *[
        F.col("texts")[name].try_cast(kind).alias(names[name], metadata={"comment": name}) for name, kind in columns.items()])


def flatten_documents(docs: DataFrame, namespace: str, threads: int = 4) -> DataFrame:
    """Write the flat tables of ``docs`` (collection, doc_id, body) into ``namespace`` and describe each.

    A column has the type of its values; where they differ, or one does not
    fit, it is text.  Names that differ only in case get a number, and the
    column's comment then holds the name as it was.  Main tables are named like
    their collection, child tables ``<collection>__<path>``.  A table that
    could not be written has null in ``n_rows``.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "flat-rows")
    part = F.concat_ws("/", "collection", "table_path")
    flat = flat_rows(docs).withColumn("part", part)
    W.stage(flat, folder, partition_by=["part"])  # each table then reads only its own rows
    try:
        stored = spark.read.schema(flat.schema).parquet(folder)
        cell = F.col("cell")
        fits = F.coalesce(*[F.when(cell["type"] == kind, cell["text"].try_cast(kind).isNotNull())
                            for kind in ("bigint", "double", "boolean", *set(_TYPES.values()) - {"string", "bigint"})], F.lit(True))
        found = stored.select("part", "collection", "table_path", F.explode_outer("cells").alias("cell")).groupBy(
            "part", "collection", "table_path", cell["name"].alias("name")).agg(
            F.collect_set(F.when(fits, cell["type"]).otherwise("string")).alias("types"), F.count("cell").alias("n")).collect()
        tables: dict[tuple, dict] = {}
        for row in found:
            columns = tables.setdefault((row["part"], row["collection"], row["table_path"]), {})
            if row["name"] is not None:
                columns[row["name"]] = (_common_type(row["types"]), row["n"])
        wanted = {part: re.sub(r"\W", "_", collection + (f"__{path.replace('[]', '')}" if path else ""), flags=re.ASCII)
                  for part, collection, path in tables}
        free = distinct_names(wanted)
        tasks, described = [], []
        for (part, collection, path), columns in sorted(tables.items()):
            kinds = {name: columns[name][0] for name in sorted(columns)}
            tasks.append(I.TableTask(part, f"{namespace}.{free[part]}", lambda p=part, k=kinds, c=bool(path): _table(
                stored.where(F.col("part") == p), k, c)))
            described.append((part, collection, path, list(kinds), sum(n for _, n in columns.values())))
        report = I.run_tasks(spark, tasks, threads).select(
            F.col("table_name").alias("part"), "target", F.col("rows_written").alias("n_rows"), "error")
    finally:
        fs.delete_created(spark, folder)
    described = spark.createDataFrame(
        described, "part string, collection string, table_path string, columns array<string>, n_values bigint")
    return described.join(report, "part").select("collection", "table_path", "target", "n_rows", "columns", "n_values", "error")
