"""References between tables that were loaded independently: finding and checking them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.workspace import quote_ident, work_root


def broken_references(child: DataFrame, child_column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: the child's rows, those without a reference, and those whose reference leads nowhere.

    The child is counted per value before the join, so a frequent value costs one row.
    """
    values = child.groupBy(F.col(child_column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_key).alias("value"), F.lit(True).alias("known")).dropDuplicates(["value"])
    orphan = F.col("value").isNotNull() & F.col("known").isNull()

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return values.join(keys, "value", "left").agg(
        rows(F.lit(True)).alias("n_rows"), rows(F.col("value").isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"), F.count(F.when(orphan, 1)).alias("orphan_keys"))


def check_references(tables: dict[str, DataFrame], references: list[tuple[str, str, str, str]]) -> DataFrame:
    """One row for each (child table, child column, parent table, parent key)."""
    checks = [
        broken_references(tables[child], column, tables[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "*")
        for child, column, parent, key in references
    ]
    return reduce(DataFrame.unionByName, checks)


def find_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Which columns hold values of which keys of other tables, judged by the values alone.

    A key is a whole-number or text column without nulls and repeated values.
    Returns one row for each column and key that share a value: ``child_table``,
    ``child_column``, ``parent_table``, ``parent_column``, ``child_values`` (the
    distinct values of the column) and ``shared_values`` (those that the key has
    too).  A reference without orphans has equal numbers.

    Every column is reduced to its distinct values first.  Then the columns that
    hold a value meet in one row for it, so no two tables are ever joined.
    """
    columns, counted = [], []
    for name, table in sorted(tables.items()):
        cells = []
        for field in table.schema.fields:
            if isinstance(field.dataType, (T.IntegralType, T.StringType)):
                number = isinstance(field.dataType, T.IntegralType)
                cells.append(F.struct(F.lit(len(columns)).alias("column"), F.lit(number).alias("number"),
                                      F.col(quote_ident(field.name)).cast("string").alias("value")))
                columns.append((name, field.name))
        if cells:
            counted.append(table.select(F.inline(F.array(*cells))).groupBy("column", "number", "value").count())
    if not counted:
        raise ValueError("no table has a whole-number or text column")
    work_root(counted[0].sparkSession)  # the shared folder for the checkpoint
    values = reduce(DataFrame.unionByName, counted).checkpoint()
    summary = values.groupBy("column").agg(F.count("value").alias("distinct"), F.max("count").alias("most"),
                                           F.count_if(F.col("value").isNull()).alias("nulls")).collect()
    keys = [row["column"] for row in summary if row["most"] == 1 and not row["nulls"]]
    table_of, column_of = (F.array(*map(F.lit, names)) for names in zip(*columns))
    sizes = {row["column"]: row["distinct"] for row in summary}
    size_of = F.array(*[F.lit(sizes.get(n, 0)).cast("bigint") for n in range(len(columns))])

    holders = values.where("value IS NOT NULL").groupBy("number", "value").agg(F.collect_list("column").alias("children"))
    parents = F.filter("children", lambda column: column.isin(keys))
    pairs = holders.select("children", F.explode(parents).alias("parent")).select("parent", F.explode("children").alias("child")).where(
        F.get(table_of, F.col("parent")) != F.get(table_of, F.col("child")))
    return pairs.groupBy("child", "parent").agg(F.count(F.lit(1)).alias("shared_values")).select(
        F.get(table_of, F.col("child")).alias("child_table"), F.get(column_of, F.col("child")).alias("child_column"),
        F.get(table_of, F.col("parent")).alias("parent_table"), F.get(column_of, F.col("parent")).alias("parent_column"),
        F.get(size_of, F.col("child")).alias("child_values"), "shared_values")
