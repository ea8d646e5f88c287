"""Appended tables whose small files are merged while loads go on."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import compaction
from sluice.operators import sinks as W

SCHEMA = "id int, day date, place string"


def rows(spark, name):
    return sorted(map(tuple, W.read_table(spark, name).collect()), key=str)


def test_appends_during_a_compaction_stay_and_a_stop_changes_nothing(spark):
    name, days = "t_compact.sales", [datetime.date(2025, 1, 1), datetime.date(2025, 1, 2), None]
    places = ["a b/c=d%41+[x]", "it's \\ ü", None]
    expected = []

    def append():
        new = [(len(expected) + n, day, place) for n, (day, place) in enumerate(zip(days * 2, places * 2))]
        compaction.append_load(spark.createDataFrame(new, SCHEMA).repartition(1), name, ["day", "place"])
        expected.extend((n, day, place) for n, day, place in new)
        assert rows(spark, name) == sorted(expected, key=str)

    def files():
        return len(W.read_table(spark, name).inputFiles())

    for _ in range(3):
        append()
    assert files() == 9

    def stop():
        assert rows(spark, name) == sorted(expected, key=str)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        compaction.compact(spark, name, before_publishing=stop)
    assert rows(spark, name) == sorted(expected, key=str) and files() == 9

    with pytest.raises(RuntimeError, match="another compaction"):
        compaction.compact(spark, name, before_publishing=lambda: compaction.compact(spark, name))
    assert rows(spark, name) == sorted(expected, key=str) and files() == 3
    append()
    append()
    old = {file.removeprefix("file://") for file in W.read_table(spark, name).inputFiles()}
    assert compaction.compact(spark, name, before_publishing=append) == 9
    assert rows(spark, name) == sorted(expected, key=str) and files() == 6
    assert compaction.compact(spark, name) == 6
    assert rows(spark, name) == sorted(expected, key=str) and files() == 3
    assert compaction.compact(spark, name) == 0
    assert not any(os.path.exists(file) for file in old if "%" not in file)
    assert not spark.catalog.tableExists(f"{name}__lock")


def test_large_partitions_become_several_files(spark):
    name = "t_compact.large"
    data = spark.range(40000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit("x").alias("part"))
    for n in range(4):
        compaction.append_load(data.where(F.col("text").startswith(str(n))).repartition(3), name, ["part"])
    total = W.read_table(spark, name).count()
    compaction.compact(spark, name, file_bytes=100_000)
    sizes = sorted(os.path.getsize(file.removeprefix("file://")) for file in W.read_table(spark, name).inputFiles())
    assert len(sizes) > 2 and sizes[0] + sizes[1] >= 100_000
    assert W.read_table(spark, name).count() == total


@pytest.mark.parametrize("sizes, merged, pieces", [
    ([10, 20], {0, 1}, 1), ([200, 300], set(), 0), ([10, 200], set(), 0), ([10, 20, 70], {0, 1}, 1), ([10, 20, 69], {0, 1, 2}, 1),
    ([50] * 6, set(), 0), ([40] * 6, {0, 1, 2, 3, 4, 5}, 2), ([5], set(), 0)])
def test_files_are_merged_until_no_two_are_small(sizes, merged, pieces):
    files = [(size, str(n)) for n, size in enumerate(sizes)]
    assert compaction.folders_to_merge(files, 100) == ({str(n) for n in merged}, pieces)


def test_only_an_old_lock_is_taken_over(spark, monkeypatch):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS t_compact")
    spark.sql("CREATE VIEW t_compact.held__lock TBLPROPERTIES ('owner' = 'other', 'since' = '5') AS SELECT 1 AS held")
    with compaction.exclusive(spark, "t_compact.held"):
        with monkeypatch.context() as patch, pytest.raises(TimeoutError):
            patch.setattr(compaction.time, "sleep", lambda _: (_ for _ in ()).throw(TimeoutError))
            with compaction.exclusive(spark, "t_compact.held"):
                pass
    assert not spark.catalog.tableExists("t_compact.held__lock")


def test_each_task_of_a_compaction_writes_one_partition(spark, monkeypatch):
    name, dealt, stage = "t_compact.days", [], W.stage
    rows = spark.range(60).select("id", F.date_add(F.lit("2025-01-01"), (F.col("id") % 30).cast("int")).alias("day"))
    for _ in range(2):
        compaction.append_load(rows, name, ["day"])

    def seen(df, *args, **options):
        dealt.extend(df.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("day").alias("days")).collect())
        stage(df, *args, **options)

    monkeypatch.setattr(W, "stage", seen)
    compaction.compact(spark, name)
    assert [row["days"] for row in dealt] == [1] * 30
