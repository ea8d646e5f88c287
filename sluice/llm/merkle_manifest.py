"""A manifest of a dataset: Merkle trees over its rows, with a proof for each row.

Nodes are appended to a tree in order.  The open subtrees keep, for each of
their leaves, the siblings met so far (a partial witness); when a subtree's
sibling is complete, both merge and their witnesses grow by one step.  Spark
builds aligned blocks of leaves in parallel, and the roots of the blocks are
appended to the next tree in the same way, until one node is left.

Each group of rows has its own tree, and the roots of the groups, in the order
of the groups, are the leaves of the last one.  A node is the SHA-256 of its
children's hexadecimal digests; where the last pair of a level has only one
node, that node's digest is hashed alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.shared import named, store

#: A block holds two to the power of this many nodes.
BLOCK_LEVELS = 12

#: One level of a proof: the parent is the hash of ``before``, the node itself and ``after``.
PROOF = "array<struct<before:string,after:string>>"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value follows its length in bytes and a colon, a null is ``-``."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
                             for value in values]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; it is the true root only for an unchanged row."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """The sibling digests of a proof, from the leaf to the root, as one string."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def append_nodes(digests: list[bytes], levels: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Append all nodes to a tree of so many levels; its root, and the siblings before and after each node by level."""
    before, after = np.zeros((2, len(digests), levels), "S64")
    subtrees: list[tuple[int, int, bytes]] = []  # level, first leaf and digest of each open subtree

    def merge(past: int) -> None:
        level, middle, right = subtrees.pop()
        _, first, left = subtrees.pop()
        after[first:middle, level], before[middle:past, level] = right, left
        subtrees.append((level + 1, first, hashlib.sha256(left + right).hexdigest().encode()))

    def twins() -> bool:
        return len(subtrees) > 1 and subtrees[-1][0] == subtrees[-2][0]

    for at, digest in enumerate(digests):
        subtrees.append((0, at, digest))
        while twins():
            merge(at + 1)
    while len(subtrees) > 1 or subtrees[0][0] < levels:
        if twins():
            merge(len(digests))
        else:  # the last node of its level has no sibling
            level, first, digest = subtrees.pop()
            subtrees.append((level + 1, first, hashlib.sha256(digest).hexdigest().encode()))
    return subtrees[0][2], before, after


def build_block(nodes: pa.Table, block_levels: int) -> tuple[pa.Table, bytes, np.ndarray, np.ndarray]:
    """The nodes of one block in order, with what :func:`append_nodes` gives for them."""
    nodes = nodes.sort_by("position")
    size = nodes.column("size")[0].as_py()  # only a tree's last block may end below the common level
    levels = block_levels if size > 1 << block_levels else (size - 1).bit_length()
    return nodes, *append_nodes([digest.encode() for digest in nodes.column("digest").to_pylist()], levels)


def place(leaves: DataFrame) -> DataFrame:
    """Add ``position``, the rank of each leaf in its tree, and ``size``, the tree's number of leaves.

    The leaves are sorted over all tasks, whatever share of them one tree
    holds; only the number of leaves of each tree in each task is added up.
    """
    order = ["tree", "rank", "digest", "copy"]
    leaves = store(leaves, "merkle-leaves").withColumn("copy", F.monotonically_increasing_id())  # spreads equal rows
    leaves = store(leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").withColumn(
        "at", F.monotonically_increasing_id()), "merkle-order").withColumn("task", F.shiftright("at", 33))
    runs = leaves.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    runs = store(runs.select(
        "tree", "task", "first", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("task")) - F.col("n")).alias("earlier")), "merkle-runs")
    return leaves.join(runs, ["tree", "task"]).withColumn("position", F.col("at") - F.col("first") + F.col("earlier"))


def prove(rows: DataFrame, digest_col: str, order_col: str, group_col: str | None = None,
          block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the trees over ``rows`` and return for each row ``record``, ``digest``, ``proof``, ``subroot`` and ``root``.

    ``record`` holds all columns of the row; give only those that you need
    again, since they travel with the digests.  ``subroot`` is the root of the
    row's group.  A tree's leaves ascend by ``order_col``; equal ones, which
    unique ids never are, by digest.  Nulls come first, and the rows with a
    null group form a group of their own.  An empty table gives no rows.
    """
    group = F.lit("") if group_col is None else F.coalesce(F.concat(F.lit("="), named(group_col).cast("string")), F.lit(""))
    leaves = place(rows.select(group.alias("tree"), named(order_col).alias("rank"), named(digest_col).alias("digest"),
                               F.struct(*map(named, rows.columns)).alias("record")))
    block = F.shiftright("position", block_levels).alias("block")

    def close(key: tuple, nodes: pa.Table) -> pa.Table:
        _, root, _, _ = build_block(nodes, block_levels)
        size = nodes.column("size")[0].as_py()
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "digest": [root.decode()],
                         "size": [-(-size >> block_levels)]})

    levels, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest is not None:
        nodes = levels[-1].select("tree", "position", "digest", "size")
        levels.append(store(nodes.groupBy("tree", block).applyInArrow(
            close, "tree string, position long, digest string, size long"), "merkle-nodes"))
        largest = -(-largest >> block_levels) if largest > 1 << block_levels else None

    subroots = levels.pop()
    if group_col is None:
        parents = subroots.select("tree", "position", F.array().cast(PROOF).alias("proof"),
                                  F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    else:
        parents = prove(subroots.select("tree", "digest"), "digest", "tree", block_levels=block_levels).select(
            "record.tree", F.lit(0).cast("long").alias("position"), "proof", F.col("digest").alias("subroot"), "root")

    def extend(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes, _, before, after = build_block(nodes, block_levels)
        above = parent.column("proof")[0].as_py()
        steps = [np.hstack([own, np.tile(np.array([step[side] for step in above], "S64"), (len(own), 1))])
                 for side, own in (("before", before), ("after", after))]
        flat = pa.StructArray.from_arrays(
            [pa.array(side.ravel().tolist(), pa.binary()).cast(pa.string()) for side in steps], fields=list(STEP))
        ends = np.arange(nodes.num_rows + 1, dtype=np.int32) * steps[0].shape[1]
        nodes = nodes.drop_columns(["size"]).append_column("proof", pa.ListArray.from_arrays(pa.array(ends), flat))
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([parent.column(name)[0].as_py()] * nodes.num_rows, pa.string()))
        return nodes

    for level in reversed(levels):
        nodes = level.select("tree", "position", "digest", "size", *(["record"] if level is leaves else []))
        columns = [f"{name} {kind}" for name, kind in nodes.drop("size").dtypes]
        parents = nodes.groupBy("tree", block).cogroup(parents.groupBy("tree", "position")).applyInArrow(
            extend, ", ".join([*columns, f"proof {PROOF}", "subroot string", "root string"]))
    return parents.select("record", "digest", "proof", "subroot", "root")
