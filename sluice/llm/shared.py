"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.workspace import new_folder, quote_ident


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: when executors are lost, later steps read the
    files again instead of repeating the work.  It also gives a following join
    an exchange on both sides, which is what lets Spark split a hot key.
    """
    folder = new_folder(df.sparkSession, f"corpus/{purpose}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_by_key(df: DataFrame, key: str, purpose: str) -> str:
    """Write ``df`` as a table in buckets of ``key`` and return its name.

    Joins on the key read the buckets as they are, so however often the table
    is joined, it is shuffled only here.  Drop it after the last of them.
    """
    spark = df.sparkSession
    name, parts = f"{purpose}_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(parts, key).write.bucketBy(parts, key).option("path", new_folder(spark, f"corpus/{purpose}")).saveAsTable(name)
    return name


def named(column: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col(quote_ident(column))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, as ``id`` and ``text``; a null text is empty."""
    return docs.select(named(id_col).alias("id"), F.coalesce(named(text_col), F.lit("")).alias("text"))


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``docs``, all columns, whose id is not in ``dropped.id``.

    The dropped ids grow with the corpus, so this is a merge join at every size
    and never relies on a broadcast.
    """
    gone = dropped.select(F.col("id").alias("__dropped_id"))
    return docs.join(gone.hint("merge"), named(id_col) == F.col("__dropped_id"), "left_anti")
