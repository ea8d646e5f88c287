"""Loads of related tables, and reports and checks over them in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import ingest as I
from sluice.operators import sinks as W
from sluice.operators.references import check_references, find_references
from sluice.plans.tables import read_table

#: Child table and column, parent table and key.
ORDER_REFERENCES = [
    ("nation", "n_regionkey", "region", "r_regionkey"),
    ("customer", "c_nationkey", "nation", "n_nationkey"),
    ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
]

BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS n_rows,
    count(*) FILTER ({column} IS NULL) AS null_rows,
    count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_rows,
    count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_keys
    FROM {child}""" for child, column, parent, key in ORDER_REFERENCES)


def check_references_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order tables, each on its own, then count the references that lead to no loaded row."""
    names = sorted({name for child, _, parent, _ in ORDER_REFERENCES for name in (child, parent)})
    report = I.ingest_custom_source(spark, lambda: names, lambda name: read_table(spark, folder, name), "raw_orders")
    failed = report.where(F.col("status") != I.LOADED).first()
    if failed:
        raise RuntimeError(f"{failed['table_name']} was not loaded: {failed['error']}")
    return check_references({name: W.read_table(spark, f"raw_orders.{name}") for name in names}, ORDER_REFERENCES)


RELATED_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events")


def discover_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find the references between tables that arrive without declared keys."""
    return find_references({name: read_table(spark, folder, name) for name in RELATED_TABLES})


def revenue_by_region(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Order count and revenue per region over the ingested star schema.

    The dimension tables are joined first; region and nation are tiny and
    Spark broadcasts them by its size statistics, while orders and customer
    are joined on the customer key (by shuffle when customer is large).
    """
    cust_region = (
        customer.select(F.col("c_custkey"), F.col("c_nationkey").cast("int").alias("c_nationkey"))
        .join(nation.select(F.col("n_nationkey").cast("int").alias("c_nationkey"),
                            F.col("n_regionkey").cast("int").alias("r_regionkey")), "c_nationkey")
        .join(region.select(F.col("r_regionkey").cast("int").alias("r_regionkey"), "r_name"), "r_regionkey")
        .select("c_custkey", "r_name")
    )
    return (
        orders.select(F.col("o_custkey").alias("c_custkey"), "o_totalprice")
        .join(cust_region, "c_custkey")
        .groupBy("r_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(28,2)").alias("revenue"),
        )
    )
