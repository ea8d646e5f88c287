"""Incremental loads driven by a cursor column (a time or an increasing key).

``append_above_mark`` is one scheduled run: it reads the mark (the greatest
cursor value) from the target table itself, reads only source rows above it
(the filter reaches the scan), and appends them as one atomic run folder.
A run that stops before it publishes leaves nothing visible.  ``catch_up``
does the work of many missed hourly runs at once.

``replay_schedule`` gives, for a whole schedule of hourly runs over a source
that grows by ``extracted_at``, exactly the rows those runs append, and the
rows they miss, without executing the runs one by one.  It rests on one fact:
because the mark only grows, after run R it equals the greatest cursor of all
rows visible at R.  So a row's fate is decided at its first run: it is
appended there when its cursor is above the greatest cursor visible before,
and never otherwise.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import fs
from sluice.operators import sinks as W
from sluice.workspace import ensure_namespace, qualified

RUN_COLUMN = "run_at"


# ------------------------------------------------------------- real runs

def create_incremental_target(spark: SparkSession, target: str, schema_ddl: str) -> None:
    """An empty append-only table whose runs are added as complete folders."""
    ns, table = W.split_name(target)
    base = ensure_namespace(spark, ns)
    if spark.catalog.tableExists(qualified(ns, table)):
        return
    spark.sql(
        f"CREATE TABLE {qualified(ns, table)} ({schema_ddl}, {RUN_COLUMN} timestamp_ntz, run string) "
        f"USING parquet PARTITIONED BY (run) LOCATION '{base}/{table}/data'"
    )


def read_mark(spark: SparkSession, target: str, cursor: str):
    return W.read_table(spark, target).agg(F.max(cursor)).first()[0]


def _above_mark(source: DataFrame, target: str, cursor: str) -> DataFrame:
    """The source rows newer than the target; the filter reaches the source's scan."""
    mark = read_mark(source.sparkSession, target, cursor)
    return source.where(F.col(cursor).isNotNull() if mark is None else F.col(cursor) > F.lit(mark))


def _add_run(rows: DataFrame, target: str, run_at: dt.datetime, fail_before_publish: bool) -> int:
    """Write a run to a folder of its own and register it once it is complete."""
    spark = rows.sparkSession
    ns, table = W.split_name(target)
    run_key = f"{run_at:%Y%m%dT%H%M%S}"
    folder = f"{ensure_namespace(spark, ns)}/{table}/data/{run_key}-{uuid.uuid4().hex}"
    counted, counter = W._with_row_count(rows)
    W.stage(counted, folder)
    if fail_before_publish:
        fs.delete_created(spark, folder)
        raise InterruptedError(f"run {run_key} stopped before publishing")
    spark.sql(f"ALTER TABLE {qualified(ns, table)} ADD PARTITION (run='{run_key}') LOCATION '{folder}'")
    spark.catalog.refreshTable(qualified(ns, table))
    return counter()


def _has_run(spark: SparkSession, target: str, run_at: dt.datetime) -> bool:
    found = spark.sql(f"SHOW PARTITIONS {qualified(*W.split_name(target))} PARTITION (run='{run_at:%Y%m%dT%H%M%S}')")
    return not found.isEmpty()


def append_above_mark(source: DataFrame, target: str, cursor: str, run_at: dt.datetime,
                      visible: F.Column | None = None, fail_before_publish: bool = False) -> int:
    """One incremental run: append source rows whose ``cursor`` exceeds the target's mark.

    ``visible`` optionally restricts the source to what exists at ``run_at``.
    A run that is in the target already adds nothing.  Returns the rows appended.
    """
    if _has_run(source.sparkSession, target, run_at):
        return 0
    rows = _above_mark(source if visible is None else source.where(visible), target, cursor)
    return _add_run(rows.withColumn(RUN_COLUMN, F.lit(run_at).cast("timestamp_ntz")), target, run_at,
                    fail_before_publish)


def catch_up(source: DataFrame, target: str, cursor: str, start: dt.datetime, until: dt.datetime,
             extracted: str = "extracted_at", fail_before_publish: bool = False) -> int:
    """Make up for all hourly runs from the target's last one to ``until`` in one job.

    The target ends up as if each hour's run had been executed on its own:
    ``run_at`` is the hour that would have loaded the row, and rows which those
    runs would have missed stay out.  ``start`` is the first hour of the schedule.
    """
    if _has_run(source.sparkSession, target, until):
        return 0
    visible = source.where(F.col(extracted) < F.lit(until).cast("timestamp_ntz"))
    return _add_run(appended_rows(_above_mark(visible, target, cursor), cursor, start), target, until,
                    fail_before_publish)


# ------------------------------------------------------- whole schedule

def hour_of(time: F.Column) -> F.Column:
    """The full hour of a timestamp without time zone, in any session time zone."""
    time = time.cast("timestamp_ntz")
    return time - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.date_part(F.lit("SECOND"), time))


def first_run(extracted: F.Column, start: dt.datetime) -> F.Column:
    """First hourly run at or after ``start`` that sees a row (extracted < run)."""
    nxt = hour_of(extracted) + F.expr("INTERVAL 1 HOUR")
    return F.greatest(nxt, F.lit(start).cast("timestamp_ntz"))


def _marks_per_run(rows: DataFrame, cursor: str) -> DataFrame:
    """Mark in force just before each run that has new rows: max cursor seen earlier."""
    per_run = rows.groupBy("_first_run").agg(F.max(cursor).alias("_run_max"))
    w = Window.orderBy("_first_run").rowsBetween(Window.unboundedPreceding, -1)
    return per_run.select("_first_run", F.max("_run_max").over(w).alias("_mark"))


def replay_schedule(source: DataFrame, cursor: str, start: dt.datetime,
                    extracted: str = "extracted_at") -> DataFrame:
    """Each source row with its first run, the mark then, and whether it is appended.

    The per-run table has one row per hour of the source's span.
    """
    rows = source.withColumn("_first_run", first_run(F.col(extracted), start))
    marks = _marks_per_run(rows, cursor)
    joined = rows.join(marks, "_first_run", "left")
    appended = F.col(cursor).isNotNull() & (F.col("_mark").isNull() | (F.col(cursor) > F.col("_mark")))
    return joined.withColumn("_appended", appended)


def schedule_end(source: DataFrame, extracted: str = "extracted_at"):
    """Last run: the first whole hour after the greatest extraction time."""
    return source.agg(
        (hour_of(F.max(extracted)) + F.expr("INTERVAL 1 HOUR")).alias("e")
    ).first()[0]


def appended_rows(source: DataFrame, cursor: str, start: dt.datetime) -> DataFrame:
    cols = source.columns
    r = replay_schedule(source, cursor, start)
    return r.where("_appended").select(*cols, F.col("_first_run").alias(RUN_COLUMN))


def missed_rows(source: DataFrame, cursor: str, start: dt.datetime, extracted: str = "extracted_at") -> DataFrame:
    r = replay_schedule(source, cursor, start, extracted)
    return r.where(~F.col("_appended")).select(
        "entry_id",
        cursor,
        extracted,
        F.col("_first_run").alias("first_run"),
        F.col("_mark").alias("mark_at_first_run"),
        F.when(F.col(cursor).isNull(), "null_cursor").otherwise("at_or_below_mark").alias("reason"),
    )
