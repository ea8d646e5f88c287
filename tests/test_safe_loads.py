"""Loads must not lose rows or tables without an error."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from sluice.operators import incremental, ingest, validation
from sluice.sources import files


def test_names_that_map_to_one_table_all_fail(spark):
    report = ingest.ingest_custom_source(spark, lambda: ["a-b", "a_b", "c"], lambda name: spark.range(2), "t_same_names")
    assert {r.table_name: r.status for r in report.collect()} == {"a-b": "failed", "a_b": "failed", "c": "loaded"}
    assert not spark.catalog.tableExists("t_same_names.a_b")


def test_nothing_is_published_after_the_deadline(spark):
    def slow(name):
        time.sleep(3)
        return spark.range(2)

    report = ingest.ingest_custom_source(spark, lambda: ["late"], slow, "t_deadline", timeout_seconds=0.5)
    assert [r.status for r in report.collect()] == ["timed_out"]
    assert not spark.catalog.tableExists("t_deadline.late")


def test_long_quoted_fields_are_counted(spark):
    line = '1,"' + 'a,""b"",' * 125_000 + '",2'
    assert spark.createDataFrame([(line,)], "line string").select(validation.csv_field_count(F.col("line"))).first()[0] == 3


def test_csv_keeps_fields_beyond_the_first_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,a\n2,b,"c,c",d\n')
    assert [tuple(r) for r in files.read_csv(spark, str(tmp_path)).collect()] == [("1", "a", None, None), ("2", "b", "c,c", "d")]


def test_full_hours_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 1, 5),)], "t timestamp_ntz")
        assert row.select(incremental.hour_of(F.col("t"))).first()[0] == dt.datetime(2025, 3, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
