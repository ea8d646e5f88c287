"""Shuffle a corpus into shards of equal row counts, for training in random order.

The shuffle takes two passes.  The first scatters the rows over buckets that fit
in memory, by a seeded hash of the id.  The second puts each bucket in random
order (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it.  Buckets
follow each other, so a shard is an even cut of the whole random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.shared import named

SHARDS, SEED = 24, 0

#: Bytes of text in a bucket; a task holds one bucket in memory, or a few.
BUCKET_BYTES = 16_000_000


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED, id_col: str = "doc_id",
                 text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows to ``folder/shard=N`` and return them as read from there.

    Columns: ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``record``,
    the whole input row.  Row counts of shards differ by one at most; empty
    shards have no folder.  Null texts count as empty.  Ids should be unique:
    rows that repeat an id share a bucket.
    """
    spark = docs.sparkSession
    size = F.octet_length(F.coalesce(named(text_col), F.lit(""))) + 8
    total, total_bytes = docs.agg(F.count(F.lit(1)), F.sum(size)).first()
    buckets = max(1, -(-(total_bytes or 0) // bucket_bytes))
    order = F.xxhash64(F.lit(seed), named(id_col))
    bucket = F.pmod(order, F.lit(buckets))

    counts = docs.groupBy(bucket.alias("bucket")).count()
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("bucket", F.coalesce(before, F.lit(0)).alias("offset"))

    rows = docs.select(bucket.alias("bucket"), F.struct(order.alias("order"), F.struct("*").alias("record")).alias("row"))
    shuffled = rows.repartition(buckets, "bucket").groupBy("bucket").agg(
        F.shuffle(F.array_sort(F.collect_list("row"), lambda a, b: F.when(a["order"] < b["order"], -1).when(
            a["order"] > b["order"], 1).otherwise(0)), seed).alias("rows"))
    placed = shuffled.join(offsets, "bucket").select("offset", F.posexplode("rows").alias("nth", "row")).select(
        (F.col("offset") + F.col("nth")).alias("place"), "row.record")

    shard = F.expr(f"cast(place * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    result = placed.withColumn("shard", shard).select("shard", (F.col("place") - first).alias("slot"), "record")
    result.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return spark.read.schema(result.schema).parquet(folder).select("shard", "slot", "record")
