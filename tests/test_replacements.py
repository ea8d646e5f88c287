"""Replacing tables, deadlines and partitioned landing zones."""

import os
import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluice.operators import ingest, validation
from sluice.operators import sinks as W
from sluice.sources import files


def ids(spark, name):
    return sorted(r["id"] for r in W.read_table(spark, name).collect())


def versions(spark, name):
    return set(os.listdir(Path(W.table_location(spark, name).removeprefix("file:")).parent))


@pytest.mark.parametrize("step", ["CREATE", "kept` RENAME", "kept__next` RENAME"])
def test_a_failure_at_any_step_of_a_replacement_keeps_the_old_table(spark, monkeypatch, step):
    W.save_table(spark.range(3), "t_swap.kept")
    before, run, create = versions(spark, "t_swap.kept"), SparkSession.sql, type(spark.catalog).createTable

    def failing_sql(self, text, *args, **kwargs):
        if step in text:
            raise RuntimeError("made-up catalog failure")
        return run(self, text, *args, **kwargs)

    def failing_create(self, *args, **kwargs):
        if step == "CREATE":
            raise RuntimeError("made-up catalog failure")
        return create(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(SparkSession, "sql", failing_sql)
        patch.setattr(type(spark.catalog), "createTable", failing_create)
        with pytest.raises(RuntimeError, match="made-up"):
            W.save_table(spark.range(9).withColumn("extra", F.lit(1)), "t_swap.kept")
    assert ids(spark, "t_swap.kept") == [0, 1, 2] and versions(spark, "t_swap.kept") == before
    assert [t.name for t in spark.catalog.listTables("t_swap") if t.name.startswith("kept")] == ["kept"]
    W.save_table(spark.range(2).withColumn("extra", F.lit(1)), "t_swap.kept")
    assert W.read_table(spark, "t_swap.kept").columns == ["id", "extra"]


def test_rows_stay_readable_when_a_process_stops_between_two_steps(spark):
    W.save_table(spark.range(3), "t_swap.stopped")
    spark.sql("ALTER TABLE t_swap.stopped RENAME TO t_swap.stopped__before")
    assert ids(spark, "t_swap.stopped") == [0, 1, 2]
    with pytest.raises(Exception):
        W.save_table(spark.range(5).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id")), "t_swap.stopped")
    assert ids(spark, "t_swap.stopped") == [0, 1, 2]
    W.save_table(spark.range(4).withColumn("extra", F.lit(1)), "t_swap.stopped")
    assert ids(spark, "t_swap.stopped") == [0, 1, 2, 3]


def test_published_rows_stay_when_tidying_fails(spark, monkeypatch):
    W.save_table(spark.range(3), "t_swap.tidy")
    run = SparkSession.sql

    def failing_sql(self, text, *args, **kwargs):
        if text.startswith("DROP TABLE") and "tidy__before" in text and self.catalog.tableExists("t_swap.tidy__before"):
            raise RuntimeError("made-up catalog failure")
        return run(self, text, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.warns(UserWarning, match="made-up"):
        patch.setattr(SparkSession, "sql", failing_sql)
        W.save_table(spark.range(5).withColumn("extra", F.lit(1)), "t_swap.tidy")
    assert ids(spark, "t_swap.tidy") == [0, 1, 2, 3, 4]
    W.save_table(spark.range(1), "t_swap.tidy")
    assert ids(spark, "t_swap.tidy") == [0]


def test_a_deadline_ends_running_jobs_and_leaves_no_files(spark):
    nap = F.udf(lambda n: time.sleep(30) or n, "long")

    def read(name):
        if name == "starts_late":
            time.sleep(1.5)
        return spark.range(4) if name == "quick" else spark.range(2).select(nap("id").alias("id"))

    W.save_table(spark.range(7), "t_late.running")
    started = time.monotonic()
    report = ingest.ingest_custom_source(spark, lambda: ["quick", "running", "starts_late"], read, "t_late", timeout_seconds=8)
    again = ingest.ingest_custom_source(spark, lambda: ["starts_late"], read, "t_late", timeout_seconds=0.5)
    assert time.monotonic() - started < 25
    assert {r.table_name: r.status for r in report.collect()} == {
        "quick": "loaded", "running": "timed_out", "starts_late": "timed_out"}
    assert [r.status for r in again.collect()] == ["timed_out"]
    assert ids(spark, "t_late.running") == list(range(7)) and len(versions(spark, "t_late.running")) == 1
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()


def test_a_stop_in_one_table_ends_the_whole_load(spark):
    staged = []

    def stop(event, task):
        if event == "staged":
            staged.append(task.table_name)
            raise KeyboardInterrupt

    tasks = [ingest.TableTask(name, f"t_stop.{name}", lambda: spark.range(5)) for name in "abcdef"]
    with pytest.raises(KeyboardInterrupt):
        ingest.run_tasks(spark, tasks, threads=1, run_id="stopped", progress=stop)
    assert staged == ["a"] and not spark.sparkContext.statusTracker().getActiveJobsIds()
    assert [r.rows_written for r in ingest.run_tasks(spark, tasks, run_id="stopped").collect()] == [5] * 6


def write(root, path, text):
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text(text)


def test_key_value_folders_become_typed_columns(spark, tmp_path):
    write(tmp_path, "sales/day=2025-01-03/site=007/a b.json", '{"n": 1, "site": "own"}\n')
    write(tmp_path, "sales/day=2025-01-04/site=7/a.json", '{"n": 2}\n{"n": 3}\n')
    write(tmp_path, "sales/day=__HIVE_DEFAULT_PARTITION__/site=-5/a.json", '{"n": 4}\n')
    write(tmp_path, "sales/top.json", '{"n": 5}\n')
    write(tmp_path, "sales/old copies/a.json", '{"n": 6, "ignored": true}\n')
    write(tmp_path, "sales/day=unknown/a.csv", "not,the,format\n")
    write(tmp_path, "notes/region=São Paulo+%/a.txt", "x\n")
    write(tmp_path, "notes/region=01/a.txt", "y\n")
    write(tmp_path, "notes/region=/a.txt", "z\n")
    report = {r.table_name: r for r in ingest.ingest_landing_zone(spark, str(tmp_path), "t_keys").collect()}
    assert (report["sales"].status, report["sales"].rows_written, report["sales"].files_ignored) == ("loaded", 5, 1)

    sales = W.read_table(spark, "t_keys.sales")
    assert sales.dtypes == [("n", "bigint"), ("day", "date"), ("site", "bigint")]
    assert sorted((r.n, str(r.day), r.site) for r in sales.collect()) == [
        (1, "2025-01-03", 7), (2, "2025-01-04", 7), (3, "2025-01-04", 7), (4, "None", -5), (5, "None", None)]
    assert W.partition_columns(spark, "t_keys.sales") == ["day", "site"]
    notes = W.read_table(spark, "t_keys.notes")
    assert {r.value: r.region for r in notes.collect()} == {"x": "São Paulo+%", "y": "01", "z": None}

    write(tmp_path, "sales/day=2025-01-05/site=north/a.json", '{"n": 7}\n')
    again = ingest.ingest_landing_zone(spark, str(tmp_path), "t_keys", tables=["sales"])
    assert again.first().rows_written == 6
    assert {(r.n, r.site) for r in W.read_table(spark, "t_keys.sales").collect()} == {
        (1, "007"), (2, "7"), (3, "7"), (4, "-5"), (5, None), (7, "north")}
    assert [r.matches for r in validation.reconcile(spark, str(tmp_path), again).collect()] == [True]


def test_tables_are_compared_side_by_side_by_the_plan_of_their_load(spark, tmp_path, monkeypatch):
    write(tmp_path, "a/a.txt", "x\n")
    write(tmp_path, "b/b.txt", "x\n")
    plan = ingest.plan_landing_zone(spark, str(tmp_path), "t_compared")
    report = ingest.ingest_landing_zone(spark, str(tmp_path), "t_compared", plan=plan)
    write(tmp_path, "b/later.txt", "y\n")
    both, digest = threading.Barrier(2, timeout=60), validation.digest
    monkeypatch.setattr(ingest, "plan_landing_zone", None)
    monkeypatch.setattr(validation, "digest", lambda table: both.wait() >= 0 and digest(table))
    compared = validation.reconcile(spark, str(tmp_path), report, plan).collect()
    assert {(r.table_name, r.source_rows, r.target_rows, r.matches) for r in compared} == {("a", 1, 1, True), ("b", 2, 1, False)}


def test_other_separators_and_malformed_xml_keep_all_values(spark, tmp_path):
    write(tmp_path, "a/a.csv", '1;a\n2;b;"c;c";d\n')
    assert [tuple(r) for r in files.read_csv(spark, str(tmp_path / "a"), options={"sep": ";"}).collect()] == [
        ("1", "a", None, None), ("2", "b", "c;c", "d")]
    # The second element is broken on purpose.
    write(tmp_path, "item/a.xml", "<all><item><n>1</n></item>\n<item><n>2</m></item>\n<item><n>3</n></item></all>\n")
    rows = files.read_xml(spark, str(tmp_path / "item"), "item").collect()
    assert sorted(r.n for r in rows if r.n is not None) == [1, 3] and sum(r._corrupt_record is not None for r in rows) == 1
    assert spark.conf.get("spark.sql.legacy.useLegacyXMLParser", "false") == "false"
