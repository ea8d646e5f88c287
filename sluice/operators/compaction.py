"""Tables that grow by appends, and merging their many small files while loads go on.

Every append and every compaction writes folders of its own, so neither changes
files that readers or the other one use.  Publishing replaces the table's list
of folders in one step.  Only that step needs the table's lock, which is a
table in the catalog: creating it succeeds for one process at a time.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import fs
from sluice.operators import sinks as W
from sluice.operators.discovery import NULL_PARTITION
from sluice.sources.files import escape_glob, source_path
from sluice.sources.listing import qualify
from sluice.workspace import ensure_namespace, qualified, quote_ident

#: No two files of a partition stay together smaller than this.
FILE_BYTES = 128 << 20

#: A lock this old was left by a stopped process; publishing takes seconds.
LEASE_SECONDS = 600.0


@contextmanager
def exclusive(spark: SparkSession, name: str) -> Iterator[None]:
    """Let one process at a time change which folders belong to the table ``name``."""
    namespace, table = W.split_name(name)
    ensure_namespace(spark, namespace)
    lock, owner = qualified(namespace, f"{table}__lock"), uuid.uuid4().hex

    def holder() -> dict[str, str]:
        try:
            return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {lock}").collect()}
        except AnalysisException:  # released in the meantime
            return {}

    while True:
        try:
            spark.sql(f"CREATE VIEW {lock} TBLPROPERTIES ('owner' = '{owner}', 'since' = '{time.time()}') AS SELECT 1 AS held")
            break
        except AnalysisException as e:
            if e.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
                raise
        if time.time() - float(holder().get("since", "inf")) > LEASE_SECONDS:
            spark.sql(f"DROP VIEW IF EXISTS {lock}")
        time.sleep(0.1)
    try:
        yield
    finally:
        if holder().get("owner") == owner:
            spark.sql(f"DROP VIEW IF EXISTS {lock}")


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def _folders(spark: SparkSession, name: str) -> set[str]:
    """The folders that hold the table's files now."""
    if W.table_location(spark, name) is None:
        return set()
    files = W.read_table(spark, name).inputFiles()
    return {qualify(spark, place) for place in {unquote(file).rpartition("/")[0] for file in files}}


def _values(folder: str, keys: list[str]) -> list[str]:
    """The partition values in the last parts of a folder's name."""
    return [unquote(part.partition("=")[2]) for part in folder.split("/")[-len(keys):]]


def _literal(value: str) -> str:
    return "null" if value == NULL_PARTITION else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _publish(spark: SparkSession, name: str, rows: DataFrame, folder: str, keys: list[str], replaced: set[str]) -> None:
    """Add a written folder to the table and take the ``replaced`` ones out, in one step."""
    with exclusive(spark, name):
        current = _folders(spark, name)
        if not replaced <= current:
            fs.delete_created(spark, folder)
            raise RuntimeError(f"another compaction of {name} was faster")
        kept = {", ".join(f"{quote_ident(key)} = {_literal(value)}" for key, value in zip(keys, _values(place, keys))): place
                for place in current - replaced}
        W.publish_or_discard(spark, name, folder, rows, keys, kept=kept, replaced=sorted(replaced))


def append_load(rows: DataFrame, name: str, partition_by: list[str], load: Column | None = None) -> None:
    """Append ``rows`` to a table that is divided by ``partition_by``, or create it.

    Readers see all of them at once.  ``load`` may name the load of each row,
    for tables that take over the files of many earlier loads.
    """
    spark, keys = rows.sparkSession, [*partition_by, W.LOAD_COLUMN]
    rows = rows.withColumn(W.LOAD_COLUMN, F.lit(uuid.uuid4().hex) if load is None else load.cast("string"))
    rows = rows.select(*[F.col(f"`{column}`") for column in rows.columns if column not in keys], *keys)
    folder = W.version_folder(spark, name)
    W.stage(rows, folder, partition_by=keys)
    _publish(spark, name, rows, folder, keys, set())


def folders_to_merge(files: list[tuple[int, str]], file_bytes: int = FILE_BYTES) -> tuple[set[str], int]:
    """Which folders of one partition to merge, given (size, folder) of its files, and into how many files."""
    files, total, chosen = sorted(files), 0, set()
    for size, folder in files:
        if total + size >= file_bytes and size >= file_bytes / 2:
            break  # this file and all larger ones are large enough beside any other
        total += size
        chosen.add(folder)
    within = [size for size, folder in files if folder in chosen]
    return (chosen, max(1, sum(within) // file_bytes)) if len(within) > 1 else (set(), 0)


def compact(spark: SparkSession, name: str, file_bytes: int = FILE_BYTES,
            before_publishing: Callable[[], None] | None = None) -> int:
    """Merge small files of a table made by :func:`append_load`; returns how many folders were replaced.

    Appends may go on meanwhile: their rows stay, and the next compaction
    merges their files.  Until the last step readers use the old files, so a
    stopped compaction changes nothing for them.  The old files are removed at
    the next publication, when no query that began before reads them.
    """
    keys, places = W.partition_columns(spark, name), sorted(_folders(spark, name))
    listed = spark.read.format("binaryFile").load([escape_glob(place) for place in places]).select("path", "length").collect() if places else []
    partitions: dict[tuple, list] = defaultdict(list)
    for path, size in listed:
        folder = path.rpartition("/")[0]
        partitions[tuple(_values(folder, keys)[:-1])].append((size, folder))
    wanted, n_files = [], 0
    for files in partitions.values():
        chosen, n = folders_to_merge(files, file_bytes)
        wanted += [(folder, n_files, n) for folder in chosen]
        n_files += n
    if not wanted:
        return 0
    replaced, pieces = {folder for folder, *_ in wanted}, spark.createDataFrame(wanted, "_folder string, _first int, _pieces int")
    rows = spark.table(qualified(*W.split_name(name)))
    columns = [F.col(quote_ident(column)) for column in rows.columns if column != W.LOAD_COLUMN]
    # Each task writes one file; the place of a row in its file deals large partitions out to several tasks.
    dealt = rows.withColumn("_folder", _folder(source_path())).where(F.col("_folder").isin(*replaced)).withColumn(
        "_row", F.monotonically_increasing_id()).join(pieces, "_folder").repartitionById(
        n_files, (F.col("_first") + F.col("_row") % F.col("_pieces")).cast("int"))
    merged = dealt.select(*columns, F.lit(uuid.uuid4().hex).alias(W.LOAD_COLUMN))
    folder = W.version_folder(spark, name)
    W.stage(merged, folder, partition_by=keys, arranged=True)
    if before_publishing:
        before_publishing()
    _publish(spark, name, merged, folder, keys, replaced)
    return len(replaced)
