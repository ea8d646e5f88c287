"""Materialized query results, keyed by their exact SQL text, reused for a time.

``materialize`` runs one SQL text into a staging table named by a hash of the
text and the time, with its expiry among the table's properties, and returns
that table while it is fresh (unless ``refresh`` is asked).  The staging
namespace is created on first use.

``replay_decisions`` applies the same policy to a whole log of submissions:
each is 'new' (it materializes at its own time) or 'reused' (it reads the
last materialization of the same text, made less than the lifetime before).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import sinks as W
from sluice.workspace import ensure_namespace, qualified, quote_ident

STAGING_NAMESPACE = "staging"
LIFETIME = dt.timedelta(hours=24)
EXPIRES_PROPERTY = "sluice.expires_at"


def staging_name(sql_text: str) -> str:
    return "q_" + hashlib.sha256(sql_text.encode("utf-8")).hexdigest()[:24]


def staging_table(sql_text: str, at: dt.datetime, namespace: str = STAGING_NAMESPACE) -> str:
    """The table for the result that ``sql_text`` had at one time."""
    return f"{namespace}.{staging_name(sql_text)}_{at:%Y%m%d_%H%M%S%f}"


def newest_result(spark: SparkSession, sql_text: str, namespace: str) -> tuple[str, dt.datetime] | None:
    """The last stored result of exactly this text, and when it expires."""
    tables = spark.sql(f"SHOW TABLES IN {quote_ident(namespace)} LIKE '{staging_name(sql_text)}_*'")
    name = max((table["tableName"] for table in tables.collect()), default=None)  # names end with the time
    if name is None:
        return None
    stored = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, name)}").collect())
    return f"{namespace}.{name}", dt.datetime.fromisoformat(stored[EXPIRES_PROPERTY])


def materialize(spark: SparkSession, sql_text: str, refresh: bool = False, now: dt.datetime | None = None,
                namespace: str = STAGING_NAMESPACE, lifetime: dt.timedelta = LIFETIME) -> str:
    """The table that holds the result of ``sql_text``; the text runs only when none is fresh.

    Expired results stay until someone drops them, since readers may still use them.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ensure_namespace(spark, namespace)
    newest = newest_result(spark, sql_text, namespace)
    if newest and not refresh and now < newest[1]:
        return newest[0]
    name = staging_table(sql_text, now, namespace)
    folder = W.version_folder(spark, name)
    W.stage(spark.sql(sql_text), folder)
    spark.sql(f"CREATE TABLE {qualified(*W.split_name(name))} USING parquet LOCATION '{folder}' "
              f"TBLPROPERTIES ('{EXPIRES_PROPERTY}' = '{(now + lifetime).isoformat()}')")
    return name


def run_reports(spark: SparkSession, log: DataFrame, namespace: str = STAGING_NAMESPACE, threads: int = 4) -> dict[int, str]:
    """Run a log of submitted reports; returns the result table of each ``query_id``.

    Every submission goes through :func:`materialize` at its own time.  Equal
    texts run in order, different ones side by side.  A report that cannot run
    has no result and stops no other.
    """
    texts: dict[str, list] = {}
    for report in log.orderBy("submitted_at", "query_id").collect():
        texts.setdefault(report["sql_text"], []).append(report)

    def run(reports) -> dict[int, str]:
        found = {}
        for report in reports:
            try:
                found[report["query_id"]] = materialize(spark, report["sql_text"], report["refresh"] is True,
                                                        report["submitted_at"], namespace)
            except PySparkException:
                continue
        return found

    with ThreadPoolExecutor(threads) as pool:
        return {query: table for found in pool.map(run, texts.values()) for query, table in found.items()}


_DECISION_SCHEMA = "query_id bigint, served string, materialized_at timestamp_ntz, result_table string"


def _decide(lifetime: dt.timedelta, namespace: str):
    """Decide submissions streamed in (text, stretch, time) order, one partition at a time."""

    def decide(batches):
        key, last = None, None
        for pdf in batches:
            served, mat, tables = [], [], []
            for text, stretch, at, refresh in zip(pdf["sql_text"], pdf["stretch"], pdf["submitted_at"],
                                                  pdf["refresh"]):
                if (text, stretch) != key:
                    key, last = (text, stretch), None
                if refresh is not True and last is not None and at - last < lifetime:
                    served.append("reused")
                else:
                    served.append("new")
                    last = at
                mat.append(last)
                tables.append(staging_table(text, pd.Timestamp(last), namespace))
            yield pd.DataFrame({"query_id": pdf["query_id"].values, "served": served, "materialized_at": mat,
                                "result_table": tables})

    return decide


def replay_decisions(log: DataFrame, lifetime: dt.timedelta = LIFETIME,
                     namespace: str = STAGING_NAMESPACE) -> DataFrame:
    """Serving decision for every submission of a query log.

    A text's history splits into independent stretches wherever a refresh
    is asked or the previous submission is at least one lifetime older,
    since both always start a new materialization.  Stretches are
    hash-partitioned, sorted within partitions, and decided in order by a
    vectorized pass that carries the last materialization time.
    """
    w = Window.partitionBy("sql_text").orderBy("submitted_at", "query_id")
    gap = F.col("submitted_at") - F.lag("submitted_at").over(w)
    starts = (
        F.lag("submitted_at").over(w).isNull()
        | F.coalesce(F.col("refresh"), F.lit(False))
        | (gap >= F.expr(f"INTERVAL {int(lifetime.total_seconds())} SECONDS"))
    )
    stretched = log.select("query_id", "submitted_at", "sql_text", "refresh").withColumn(
        "stretch", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    n = log.sparkSession.sparkContext.defaultParallelism
    ordered = stretched.repartition(n, "sql_text", "stretch").sortWithinPartitions(
        "sql_text", "stretch", "submitted_at", "query_id")
    return ordered.mapInPandas(_decide(lifetime, namespace), _DECISION_SCHEMA)


def daily_hit_rate(decisions: DataFrame, log: DataFrame) -> DataFrame:
    j = decisions.join(log.select("query_id", "submitted_at"), "query_id")
    return j.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(F.col("served") == "reused", 1)).alias("reused"),
    ).withColumn("hit_rate", (F.col("reused") / F.col("submissions")).cast("double"))
