"""Jobs over logs of the SQL that users submitted to the warehouse."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import query_cache as Q
from sluice.operators import sinks as W
from sluice.plans.tables import read_table
from sluice.workspace import ensure_namespace, new_folder, qualified

#: The tables that reports read, under the same names in namespace ``wh``.
REPORT_TABLES = ("ledger_rows", "customer", "orders", "nation")


def materialize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored result serves each submission.

    The expiry of every result is kept in ``staging.results``.
    """
    decisions = Q.replay_decisions(read_table(spark, folder, "query_log"))
    expiry = F.col("materialized_at") + F.lit(Q.LIFETIME)
    W.save_table(decisions.withColumn("expires_at", expiry), f"{Q.STAGING_NAMESPACE}.results")
    return W.read_table(spark, f"{Q.STAGING_NAMESPACE}.results").drop("expires_at")


def query_cache_daily_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(spark, folder, "query_log")
    return Q.daily_hit_rate(Q.replay_decisions(log), log)


def materialize_query_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Run the submitted reports and return the rows of every result that was stored."""
    for name in REPORT_TABLES:
        W.save_table(read_table(spark, folder, name), f"wh.{name}")
    namespace = f"staging_{new_folder(spark, 'reports')[-12:]}"  # results of an earlier log would count as fresh
    ensure_namespace(spark, namespace)
    served = Q.run_reports(spark, read_table(spark, folder, "report_log"), namespace)
    first: dict[str, int] = {}
    for query, table in served.items():
        first.setdefault(table, query)
    results = [spark.table(qualified(*W.split_name(table))).select(F.lit(query).cast("bigint").alias("query_id"), "item", "n")
               for table, query in first.items()]
    results.append(spark.createDataFrame([], "query_id bigint, item string, n bigint"))
    while len(results) > 1:  # in pairs, since every union is checked with all that it holds
        results = [pair[0].unionByName(pair[1]) if len(pair) > 1 else pair[0] for pair in batched(results, 2)]
    return results[0]
