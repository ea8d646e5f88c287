"""Whole-source ingestion: discover tables, load each, report every outcome.

A source is described by a catalog of tables (one row each) and a reader
that turns one catalog row into a DataFrame.  Every table is loaded as its
own Spark job from a thread pool, published atomically with
:func:`sluice.operators.sinks.replace_table`, and reported with its status:
``loaded``, ``skipped``, ``failed`` or ``timed_out``.  One table's failure
never changes another's outcome, and a failed table keeps its previous rows.
"""

from __future__ import annotations

import concurrent.futures as cf
import hashlib
import threading
import time
import uuid
from collections import Counter
from dataclasses import dataclass, field
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import fs
from sluice.operators import discovery as D
from sluice.operators import sinks as W
from sluice.sources import files as S
from sluice.sources import jdbc as J
from sluice.sources.listing import list_objects, qualify
from sluice.workspace import quote_ident

LOADED, SKIPPED, FAILED, TIMED_OUT = "loaded", "skipped", "failed", "timed_out"

REPORT_SCHEMA = (
    "source_type string, table_name string, target string, format string, status string, "
    "rows_written bigint, files_ignored bigint, error string"
)


@dataclass
class TableTask:
    """One table to load: its name, target and how to read it."""

    table_name: str
    target: str
    read: Callable[[], DataFrame] | None
    format: str | None = None
    files_ignored: int | None = None
    status: str | None = None  # preset for skipped / failed-before-read tables
    error: str | None = None
    partition_by: list[str] = field(default_factory=list)


@dataclass
class Outcome:
    table_name: str
    target: str
    format: str | None
    status: str
    rows_written: int | None
    files_ignored: int | None
    error: str | None


def error_text(e: BaseException) -> str:
    """One-line description of an error, using the JVM message for Spark errors."""
    jvm_error = getattr(e, "java_exception", None)
    text = str(jvm_error.toString()) if jvm_error is not None else str(e)
    first = text.strip().splitlines()[0] if text.strip() else ""
    return f"{type(e).__name__}: {first}" if first else type(e).__name__


def _staged_name(run_id: str, task: TableTask) -> str:
    return hashlib.sha1(f"{run_id}\x00{task.target}".encode()).hexdigest()


def _load_one(spark: SparkSession, task: TableTask, run_id: str | None, group: str,
              progress: Callable[[str, TableTask], None] | None) -> Outcome:
    sc = spark.sparkContext
    sc.setJobGroup(group, f"load {task.target}", interruptOnCancel=True)
    try:
        df = task.read()
        rows = _publish(df, task, run_id, progress)
        return Outcome(task.table_name, task.target, task.format, LOADED, rows, task.files_ignored, None)
    except Exception as e:  # each table is isolated: report, never raise
        return Outcome(task.table_name, task.target, task.format, FAILED, None, task.files_ignored, error_text(e))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def _publish(df: DataFrame, task: TableTask, run_id: str | None,
             progress: Callable[[str, TableTask], None] | None) -> int:
    """Stage and publish one table; repeating it with the same run id changes nothing."""
    spark = df.sparkSession
    progress = progress or (lambda event, task: None)
    run_id = run_id or uuid.uuid4().hex
    ns, table = W.split_name(task.target)
    base = W.ensure_namespace(spark, ns)
    folder = f"{base}/{table}/{W.VERSION_PREFIX}{_staged_name(run_id, task)}"
    current = W.table_location(spark, task.target)
    if current and W._strip_scheme(current).rstrip("/") == W._strip_scheme(folder):
        return W.read_table(spark, task.target).count()
    progress("read", task)  # raises where the load has ended, so a late reader touches no files of a new attempt
    fs.delete_created(spark, folder)  # unfinished attempt of this same run
    counted, counter = W._with_row_count(df)
    W.stage(counted, folder, partition_by=task.partition_by)
    try:
        progress("staged", task)
    except Exception:
        fs.delete_created(spark, folder)
        raise
    W.publish_or_discard(spark, task.target, folder, df, task.partition_by)
    progress("published", task)
    return counter()


#: How long a load may take to end once its Spark jobs are cancelled.
GRACE_SECONDS = 10.0


def run_tasks(spark: SparkSession, tasks: Iterable[TableTask], threads: int = 4,
              timeout_seconds: float | None = None, run_id: str | None = None,
              progress: Callable[[str, TableTask], None] | None = None,
              source_type: str | None = None) -> DataFrame:
    """Load every task, at most ``threads`` at a time, under an optional deadline.

    Tables still running when the deadline passes are reported ``timed_out``.
    Their Spark jobs are cancelled, no new ones start, and nothing they wrote
    stays or is published.  A reader that is busy outside Spark for more than
    ``GRACE_SECONDS`` is no longer waited for.  A stop of the process, such as
    a KeyboardInterrupt, that reaches a load ends the others in the same way
    and is raised.  Returns the report DataFrame (one row per task).
    """
    tasks = list(tasks)
    outcomes: dict[str, Outcome] = {}
    runnable = []
    sharing = Counter(t.target.lower() for t in tasks if t.status is None)
    for t in tasks:
        if t.status is None and sharing[t.target.lower()] > 1:
            outcomes[t.target + "\x00" + t.table_name] = Outcome(
                t.table_name, t.target, t.format, FAILED, None, t.files_ignored, "several tables would load into this target")
        elif t.status is not None:
            outcomes[t.target + "\x00" + t.table_name] = Outcome(
                t.table_name, t.target, t.format, t.status, None, t.files_ignored, t.error)
        else:
            runnable.append(t)
    prefix = f"sluice-{uuid.uuid4().hex[:12]}"
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    expired, gate, publishing = threading.Event(), threading.Lock(), set()

    def guarded(task: TableTask, group: str) -> Outcome:
        if expired.is_set():
            return Outcome(task.table_name, task.target, task.format, TIMED_OUT, None, task.files_ignored,
                           "deadline passed before the load started")

        def guard(event: str, t: TableTask) -> None:
            with gate:
                if expired.is_set() and event != "published":
                    raise TimeoutError("deadline passed before publishing")
                if event == "staged":
                    publishing.add(group)
            if progress:
                progress(event, t)

        return _load_one(spark, task, run_id, group, guard)

    pool = cf.ThreadPoolExecutor(max_workers=max(1, threads))
    futures = {}
    try:
        for i, t in enumerate(runnable):
            futures[pool.submit(guarded, t, f"{prefix}-{i}")] = (t, f"{prefix}-{i}")
        remaining = None if deadline is None else max(0.0, deadline - time.monotonic())
        not_done = cf.wait(futures, timeout=remaining, return_when=cf.FIRST_EXCEPTION).not_done  # failed loads raise nothing
        with gate:
            if not_done:
                expired.set()
            late = {fut for fut in not_done if futures[fut][1] not in publishing}
        grace, running = time.monotonic() + GRACE_SECONDS, late
        while running and time.monotonic() < grace:
            for fut in running:  # again and again, since a load may start one more job
                spark.sparkContext.cancelJobGroup(futures[fut][1])
            running = cf.wait(running, timeout=0.2).not_done
        for fut, (t, _) in futures.items():
            if fut in late:
                out = Outcome(t.table_name, t.target, t.format, TIMED_OUT, None, t.files_ignored, "cancelled at the deadline")
            else:
                out = fut.result()
            outcomes[t.target + "\x00" + t.table_name] = out
    finally:
        pool.shutdown(wait=not expired.is_set(), cancel_futures=True)
    rows = [
        (source_type, o.table_name, o.target, o.format, o.status, o.rows_written, o.files_ignored, o.error)
        for o in outcomes.values()
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# ----------------------------------------------------------- landing zones

def plan_landing_zone(spark: SparkSession, root: str, namespace: str = "raw_landing",
                      listing: DataFrame | None = None) -> list[dict]:
    """One plan row per folder of the zone below ``root``.

    Discovery and the format vote run as DataFrame jobs over the listing;
    only the per-folder result (one row per table) is collected.
    """
    root_q = qualify(spark, root).rstrip("/") + "/"
    if listing is None:  # Spark lists no marker files, so the folders themselves are added as placeholders
        folders = [(f"{folder.rstrip('/')}/",) for folder in fs.child_dirs(spark, root_q)]
        listing = list_objects(spark, root_q).select("path").unionByName(spark.createDataFrame(folders, "path string")).checkpoint()
    names = D.sanitize_target_names(D.discover_folders(listing, root_q))
    rows = D.folder_plans(listing, root_q).join(names, "table_name").collect()
    keys: dict[str, dict[str, str]] = {}
    if any(max(r["depths"], default=0) for r in rows):
        for r in D.partition_types(listing, root_q).orderBy("table_name", "key").collect():
            keys.setdefault(r["table_name"], {})[r["key"]] = r["type"]
    return [
        dict(
            table_name=r["table_name"],
            folder=root_q + r["table_name"],
            format=r["format"],
            files_ignored=r["files_ignored"],
            target=f"{namespace}.{r['target_name']}",
            collision=r["collision"],
            part_file=r["part_file"],
            depths=r["depths"],
            partitions={} if r["format"] == "xlsx" else keys.get(r["table_name"], {}),  # decoded sheets have no paths
        )
        for r in rows
    ]


def landing_tasks(spark: SparkSession, plan: list[dict]) -> list[TableTask]:
    tasks = []
    for p in plan:
        task = TableTask(p["table_name"], p["target"], None, p["format"], p["files_ignored"])
        if p["format"] is None:
            task.status = SKIPPED
        elif p["collision"]:
            task.status, task.error = FAILED, f"target name {p['target']} collides with another folder"
        elif p["part_file"]:
            task.status, task.error = FAILED, f"compressed part file cannot be decoded: {p['part_file']}"
        elif p["format"] == "xls":
            task.status, task.error = FAILED, "legacy binary workbooks (.xls) have no reader"
        else:
            task.read = folder_reader(spark, p)
            task.partition_by = list(p["partitions"])
        tasks.append(task)
    return tasks


def folder_reader(spark: SparkSession, plan: dict) -> Callable[[], DataFrame]:
    """A function that reads one planned folder, with its ``key=value`` folders as typed columns.

    A key takes the place of a column of that name in the files.
    """
    folder, fmt, name, partitions = plan["folder"], plan["format"], plan["table_name"], plan["partitions"]

    def read() -> DataFrame:
        df = S.read_format(spark, S.partitioned_files(folder, fmt, plan["depths"]) if partitions else folder, fmt, name)
        if fmt == "xml" and not [c for c in df.columns if c != S.CORRUPT]:
            raise ValueError(f"no element named '{name}' (the row tag) in folder {name}")
        if not partitions:
            return df
        keys = {key.lower() for key in partitions}
        below = F.substring(S.source_path(), len(folder) + 1, 1 << 30)
        return df.select(*[F.col(quote_ident(c)) for c in df.columns if c.lower() not in keys],
                         *[D.partition_value(below, key).cast(kind).alias(key) for key, kind in partitions.items()])

    return read


def ingest_landing_zone(spark: SparkSession, root: str, namespace: str = "raw_landing", threads: int = 4,
                        timeout_seconds: float | None = None, run_id: str | None = None,
                        progress: Callable[[str, TableTask], None] | None = None,
                        tables: list[str] | None = None, plan: list[dict] | None = None) -> DataFrame:
    """Load every folder below ``root``, or those named in ``tables``, into ``namespace.<folder>`` and report each.

    ``plan`` is what :func:`plan_landing_zone` returned for the same zone and namespace, if the caller has it.
    """
    plan = plan_landing_zone(spark, root, namespace) if plan is None else plan
    plan = [p for p in plan if tables is None or p["table_name"] in tables]
    return run_tasks(spark, landing_tasks(spark, plan), threads, timeout_seconds, run_id, progress, source_type="gs")


def ingest_custom_source(spark: SparkSession, list_tables: Callable[[], Iterable[str]],
                         read_table: Callable[[str], DataFrame], namespace: str, threads: int = 4,
                         timeout_seconds: float | None = None) -> DataFrame:
    """Ingest all tables of a user-defined source given as a lister and a reader."""
    tasks = []
    for name in list_tables():
        tasks.append(TableTask(name, f"{namespace}.{_sanitize(name)}", (lambda n=name: read_table(n))))
    return run_tasks(spark, tasks, threads, timeout_seconds, source_type="custom")


def _sanitize(name: str) -> str:
    return "".join(ch if (ch.isascii() and (ch.isalnum() or ch == "_")) else "_" for ch in name)


# ------------------------------------------------------------- databases

def ingest_database(spark: SparkSession, url: str, namespace: str, tables: Iterable[J.SourceTable], threads: int = 4,
                    num_partitions: int = 4, timeout_seconds: float | None = None,
                    options: dict | None = None, even: bool = False) -> DataFrame:
    """Snapshot discovered tables and views of a live database into ``namespace``.

    ``tables`` comes from :func:`sluice.sources.jdbc.discover`.  A table with a
    primary key is read in ``num_partitions`` ranges of it: of equal width for a
    number, of equal numbers of rows for other keys, and for all with ``even``.
    Views are copied as tables.  Returns the report with the table type and key
    of each table.
    """

    def reader(table: J.SourceTable) -> Callable[[], DataFrame]:
        column = table.split_column or next(iter(table.primary_key), None)
        by_rows = column and (even or not table.split_column)
        return lambda: (J.read_evenly if by_rows else J.read_table)(
            spark, url, table.reference, column and table.quoted(column), num_partitions, options)

    tasks, described = [], []
    for table in tables:
        task = TableTask(table.name, f"{namespace}.{_sanitize(table.name)}", reader(table), format="jdbc")
        tasks.append(task)
        described.append((task.table_name, task.target, table.kind, ",".join(table.primary_key)))
    report = run_tasks(spark, tasks, threads, timeout_seconds, source_type="jdbc")
    described = spark.createDataFrame(described, "table_name string, target string, table_type string, primary_key string")
    return report.join(described, ["table_name", "target"], "left")


# --------------------------------------------------------- configured steps

STEP_REPORT_SCHEMA = (
    "step_id bigint, source_type string, target string, status string, tables_loaded bigint, "
    "tables_failed bigint, error string"
)


def run_steps(spark: SparkSession, steps: DataFrame, runners: dict[str, Callable[[dict], DataFrame]]) -> DataFrame:
    """Run every valid configured step with the runner of its source type.

    ``steps`` is the output of :func:`sluice.operators.steps.validate_steps`
    (one row per step).  Invalid steps are reported with their reason; a
    step whose source cannot be reached is reported 'failed' with the error
    text, redacted of its credentials.  Steps run one after another, each
    with its own thread pool of table loads.
    """
    from sluice.operators.steps import redact_text

    out = []
    for s in steps.collect():
        step = s.asDict()
        if step["status"] != "valid":
            out.append((step["step_id"], step["source_type"], step["target"], "invalid", 0, 0, step["reason"]))
            continue
        try:
            report = runners[step["source_type"]](step).collect()
            loaded = sum(1 for r in report if r["status"] == LOADED)
            failed = len(report) - loaded
            status = "loaded" if failed == 0 else ("partial" if loaded else "failed")
            out.append((step["step_id"], step["source_type"], step["target"], status, loaded, failed, None))
        except Exception as e:  # one unreachable source never stops the other steps
            out.append((step["step_id"], step["source_type"], step["target"], "failed", 0, 0,
                        redact_text(error_text(e), step.get("password"))))
    return spark.createDataFrame(out, STEP_REPORT_SCHEMA)
