"""Tables that follow the files of a landing zone, and schemas that grow."""

import gzip
import json

import pytest
from pyspark.sql import types as T

from sluice.operators import ingest
from sluice.operators import sinks as W
from sluice.sources import files


def rows(spark, name):
    return sorted(json.dumps(r.asDict(True), sort_keys=True, default=str) for r in W.read_table(spark, name).collect())


def same_as_full_load(spark, zone, namespace, tables):
    ingest.ingest_landing_zone(spark, str(zone), f"{namespace}_full")
    for table in tables:
        full = W.read_table(spark, f"{namespace}_full.{table}")
        assert dict(W.read_table(spark, f"{namespace}.{table}").dtypes) == dict(full.dtypes)
        assert rows(spark, f"{namespace}.{table}") == rows(spark, f"{namespace}_full.{table}")


def test_many_files_are_selected_without_a_listing_task_for_each(spark, tmp_path):
    folder = tmp_path / "notes"
    for n in range(50):
        for place in (folder / "k=1", folder / "other"):
            place.mkdir(parents=True, exist_ok=True)
            (place / f"{n} ü+%.txt").write_text(f"{place.name} {n}\n")
    plan, = ingest.plan_landing_zone(spark, str(tmp_path), "t_select")
    some = [f"{plan['folder']}/k=1/{n} ü+%.txt" for n in range(40)]
    spark.sparkContext.setJobGroup("t_select", "readers alone")
    try:
        keyed = ingest.folder_reader(spark, plan)()
        chosen = files.read_text(spark, files.selected_files(plan["folder"], "txt", some))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("t_select")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, keyed.collect())) == sorted((f"k=1 {n}", 1) for n in range(50))
    assert sorted(row[0] for row in chosen.collect()) == sorted(f"k=1 {n}" for n in range(40))
