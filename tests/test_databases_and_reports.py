import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from sluice.operators import ingest as I
from sluice.operators import query_cache as Q
from sluice.operators import references as R
from sluice.operators import sinks as W

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_result_is_reused_until_it_expires_or_is_refreshed(spark):
    namespace, noon = f"t_stage_{uuid.uuid4().hex[:8]}", dt.datetime(2025, 1, 1, 12)
    hour = dt.timedelta(hours=1)
    W.save_table(spark.range(3), "t_stage_input.numbers")
    text = "SELECT count(*) AS n FROM t_stage_input.numbers"

    def run(at, refresh=False, sql=text):
        return Q.materialize(spark, sql, refresh, at, namespace)

    first = run(noon)
    W.save_table(spark.range(5), "t_stage_input.numbers")
    assert run(noon + 23 * hour) == first and spark.table(first).first()["n"] == 3
    assert run(noon + 23 * hour, sql=text + " ") != first
    refreshed = run(noon + 23 * hour, refresh=True)
    assert refreshed != first and spark.table(refreshed).first()["n"] == 5
    assert run(noon + 46 * hour) == refreshed != run(noon + 47 * hour)


def test_looking_for_a_stored_result_starts_no_spark_job(spark):
    at = dt.datetime(2025, 1, 1)
    table = Q.materialize(spark, "SELECT 7 AS n", now=at, namespace="t_lookup")
    spark.sparkContext.setJobGroup("t_lookup", "look only")
    try:
        assert Q.newest_result(spark, "SELECT 7 AS n", "t_lookup") == (table, at + Q.LIFETIME)
        assert Q.newest_result(spark, "SELECT 8 AS n", "t_lookup") is None
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("t_lookup")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_reports_follow_the_cache_rules_and_failures_stop_nothing(spark):
    noon, namespace = dt.datetime(2025, 1, 1, 12), f"t_stage_{uuid.uuid4().hex[:8]}"
    log = spark.createDataFrame(
        [(n, noon + dt.timedelta(hours=h), text, refresh) for n, h, text, refresh in [
            (1, 0, "SELECT 1 AS n", None), (2, 1, "SELECT 1 AS n", False), (3, 2, "SELECT * FROM absent.t", True),
            (4, 3, "SELECT 1 AS n", True), (5, 26, "SELECT 1 AS n", False), (6, 27, "SELECT 1 AS n", False)]],
        "query_id bigint, submitted_at timestamp_ntz, sql_text string, refresh boolean")
    expected = {r["query_id"]: r["result_table"] for r in Q.replay_decisions(log, namespace=namespace).collect()}
    served = Q.run_reports(spark, log, namespace)
    assert served == {query: table for query, table in expected.items() if query != 3}
    assert served[1] == served[2] != served[4] == served[5] != served[6]


LEDGER = "entry_id bigint, updated_at timestamp_ntz, created_at timestamp_ntz, extracted_at timestamp_ntz, amount int, memo string"


def _at(hour):
    return None if hour is None else dt.datetime(2025, 1, 1, hour)


def test_broken_references(spark):
    child = spark.createDataFrame([(1,), (1,), (7,), (7,), (8,), (None,)], "parent int")
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id int")
    assert tuple(R.broken_references(child, "parent", parent, "id").first()) == (6, 1, 3, 2)
    assert tuple(R.broken_references(child.where("false"), "parent", parent, "id").first()) == (0, 0, 0, 0)


def test_marker_only_folder_is_reported_and_choice_holds(spark, tmp_path):
    for path, text in {"orders/a.json": '{"a": 1}\n', "done/_SUCCESS": "", "notes/n.txt": "x\n"}.items():
        os.makedirs(tmp_path / os.path.dirname(path), exist_ok=True)
        (tmp_path / path).write_text(text)
    report = {r["table_name"]: r["status"] for r in I.ingest_landing_zone(spark, str(tmp_path), "t_zone").collect()}
    assert report == {"orders": "loaded", "done": "skipped", "notes": "loaded"}
    chosen = I.ingest_landing_zone(spark, str(tmp_path), "t_zone2", tables=["notes", "absent"]).collect()
    assert [(r["table_name"], r["rows_written"]) for r in chosen] == [("notes", 1)]


def test_nothing_is_published_after_the_deadline(spark):
    def slow(name):
        time.sleep(3)
        return spark.range(2)

    report = I.ingest_custom_source(spark, lambda: ["late"], slow, "t_deadline", timeout_seconds=0.5).first()
    assert report["status"] == "timed_out" and W.table_location(spark, "t_deadline.late") is None
