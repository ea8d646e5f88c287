import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import sinks as W


def _rows(spark, ids):
    return spark.createDataFrame([(i, f"v{i}") for i in ids], "id bigint, v string")


def _ids(spark, name):
    return sorted(r["id"] for r in W.read_table(spark, name).collect())


def test_truncate_replaces_rows_and_schema(spark):
    W.save_table(_rows(spark, [2, 4]), "t_sinks.a", W.TRUNCATE)
    W.save_table(_rows(spark, [1, 3]).withColumn("extra", F.lit(1)).drop("v"), "t_sinks.a", W.TRUNCATE)
    t = W.read_table(spark, "t_sinks.a")
    assert t.columns == ["id", "extra"] and _ids(spark, "t_sinks.a") == [1, 3]


def test_append_matches_columns_by_name_and_keeps_repeats(spark):
    W.save_table(_rows(spark, [2, 4]), "t_sinks.b", W.TRUNCATE)
    W.save_table(_rows(spark, [2, 4]).select("v", "id"), "t_sinks.b", W.APPEND)
    assert _ids(spark, "t_sinks.b") == [2, 2, 4, 4]
    assert {r["v"] for r in W.read_table(spark, "t_sinks.b").collect()} == {"v2", "v4"}


def test_write_empty_refuses_rows_and_keeps_target(spark):
    W.save_table(_rows(spark, []), "t_sinks.e", W.TRUNCATE)
    W.save_table(_rows(spark, [2]), "t_sinks.f", W.TRUNCATE)
    W.save_table(_rows(spark, [1]), "t_sinks.e", W.EMPTY)
    with pytest.raises(W.TargetNotEmpty):
        W.save_table(_rows(spark, [1]), "t_sinks.f", W.EMPTY)
    assert _ids(spark, "t_sinks.e") == [1] and _ids(spark, "t_sinks.f") == [2]


def test_create_never_fails_without_creating(spark):
    with pytest.raises(W.TargetMissing):
        W.save_table(_rows(spark, [1]), "t_sinks.missing", W.APPEND, W.NEVER)
    assert not spark.catalog.tableExists("t_sinks.missing")


def test_failed_write_keeps_old_rows_and_no_staged_files(spark):
    W.save_table(_rows(spark, [2, 4]), "t_sinks.g", W.TRUNCATE)
    location = W.table_location(spark, "t_sinks.g")
    parent = os.path.dirname(location.replace("file:", ""))
    before = set(os.listdir(parent))
    bad = _rows(spark, [1]).withColumn("id", F.expr("CAST(assert_true(id < 0) AS bigint)"))
    with pytest.raises(Exception):
        W.save_table(bad, "t_sinks.g", W.TRUNCATE)
    assert _ids(spark, "t_sinks.g") == [2, 4]
    assert set(os.listdir(parent)) == before


def test_empty_table_reads_as_typed_zero_rows(spark):
    W.save_table(_rows(spark, []), "t_sinks.h", W.TRUNCATE)
    t = W.read_table(spark, "t_sinks.h")
    assert t.count() == 0 and t.schema.simpleString() == "struct<id:bigint,v:string>"


def test_a_changed_schema_replaces_the_table_only_when_it_can_be_created(spark):
    W.save_table(spark.range(3).selectExpr("id", "'x' as Location"), "t_safe.kept")
    assert W.table_location(spark, "t_safe.kept").rsplit("/", 1)[1].startswith("v-")
    nested = spark.range(2).selectExpr("id", "named_struct('user-id', id, 'a b', 'y') as `odd-name`")
    W.save_table(nested, "t_safe.kept")
    assert [r["odd-name"]["user-id"] for r in W.read_table(spark, "t_safe.kept").orderBy("id").collect()] == [0, 1]

    broken = spark.range(2).selectExpr("id", "id as ID2").toDF("same", "SAME")
    with pytest.raises(Exception):
        W.save_table(broken, "t_safe.kept")
    assert W.read_table(spark, "t_safe.kept").count() == 2
