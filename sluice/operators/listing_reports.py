"""Operational reports over a landing-zone listing: inventory, arrivals, sizes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import discovery as D

# Relative rank error of the percentile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def inventory(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Per folder: files, bytes, newest change and files of no supported format."""
    a = D.annotate_paths(listing, root).where(F.col("table_name").isNotNull())
    is_file = ~F.col("is_placeholder")
    return a.groupBy("table_name").agg(
        F.count(F.when(is_file, 1)).alias("n_files"),
        F.coalesce(F.sum(F.when(is_file, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max(F.when(is_file, F.col("modified_at"))).alias("newest"),
        F.count(F.when(is_file & F.col("format").isNull(), 1)).alias("n_unsupported"),
    )


def changed_since(listing: DataFrame, mark: dt.datetime, root: str = "landing/") -> DataFrame:
    """Voting data files modified strictly after ``mark``."""
    return (
        D.voting_files(listing, root)
        .where(F.col("modified_at") > F.lit(mark).cast("timestamp_ntz"))
        .select("table_name", "path", "size_bytes", "modified_at")
    )


def daily_arrivals(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Files and bytes changed per folder and calendar day."""
    a = D.annotate_paths(listing, root).where(F.col("table_name").isNotNull() & ~F.col("is_placeholder"))
    return a.groupBy("table_name", F.to_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )


def size_quantiles(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Approximate p50/p90/p99 file size per folder from a mergeable sketch.

    ``percentile_approx`` builds a bounded-size summary per partition and
    merges them, so a hot folder with a third of all files never has its
    sizes gathered in one place.
    """
    v = D.voting_files(listing, root)
    return v.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    ).select(
        "table_name",
        "n_files",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
