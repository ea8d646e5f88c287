"""Connected components of a graph given as pairs, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import store


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest of them and the node itself.

    The large star moves the neighbours above the node, the small star those
    below it together with the node.
    """
    around = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if large:
        around = around.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    smallest = store(around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")), "stars")
    moved = around.join(smallest, "node")
    if large:
        moved = moved.where("other > node").select(F.col("other").alias("high"), "low")
    else:
        moved = moved.select(F.col("other").alias("high"), "low").unionByName(
            smallest.select(F.col("node").alias("high"), "low"))
    return store(moved.where("high > low").distinct(), "star-edges")


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``low`` < ``high``) to the smallest node it is connected with.

    Returns ``id`` and ``class_id``; the smallest node of a component has no row.
    The number of passes grows with the logarithm of the longest path.
    """
    def state(pairs):
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    before, now = None, state(edges)
    while now != before and now[0]:
        edges = _star(_star(edges, large=True), large=False)
        before, now = now, state(edges)
    return edges.select(F.col("high").alias("id"), F.col("low").alias("class_id"))
