"""References found by values, and groups of tables that are published together."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import references as R
from sluice.operators import snapshots as SN


def test_references_follow_from_values(spark):
    tables = {
        "shops": spark.createDataFrame([(1, "A"), (2, "B"), (3, "b")], "id int, code string"),
        "sales": spark.createDataFrame([(10, 1, "A", 2.0), (11, 1, "b", 2.0), (12, 9, "b ", 1.0), (13, None, None, 1.0)],
                                       "sale bigint, shop bigint, `shop code` string, price double"),
        "nothing": spark.createDataFrame([], "id int"),
    }
    found = {tuple(r) for r in R.find_references(tables).collect()}
    assert found == {("sales", "shop", "shops", "id", 2, 1), ("sales", "shop code", "shops", "code", 3, 2)}
    twice = R.find_references({**tables, "sales": tables["sales"].union(tables["sales"])}).collect()
    assert {tuple(r) for r in twice} == found


def test_readers_see_all_tables_of_one_load(spark):
    def load(n, fail=False, stop=None):
        broken = F.raise_error(F.lit("made-up failure")).cast("long").alias("id")
        return SN.publish_snapshot(spark, "t_group", {
            "a": lambda: spark.range(n).withColumn(f"c{n}", F.lit(1)),
            "b": lambda: spark.range(n).select(broken if fail else "id")}, stop)

    def seen():
        return {name: (table.count(), len(table.columns)) for name, table in SN.read_snapshot(spark, "t_group", ["a", "b"]).items()}

    with pytest.raises(LookupError):
        SN.read_snapshot(spark, "t_group", ["a"])
    first = load(2)
    with pytest.raises(Exception, match="made-up failure"):
        load(3, fail=True)
    assert SN.current_snapshot(spark, "t_group") == first and seen() == {"a": (2, 2), "b": (2, 1)}

    def stop():
        assert seen() == {"a": (2, 2), "b": (2, 1)}
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load(4, stop=stop)
    assert seen() == {"a": (2, 2), "b": (2, 1)}
    second = load(5)
    assert seen() == {"a": (5, 2), "b": (5, 1)}
    tables = {t.name for t in spark.catalog.listTables("t_group")}
    assert tables == {f"{name}__{load}" for name in "ab" for load in (first, second)}
    folder = spark.sql("DESCRIBE NAMESPACE t_group").where("info_name = 'Location'").first()[1].removeprefix("file:")
    assert sum(name.startswith("v-") for table in os.listdir(folder) for name in os.listdir(f"{folder}/{table}")) == 4
