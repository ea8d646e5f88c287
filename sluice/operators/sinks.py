"""Publishing DataFrames as catalog tables.

Every table lives in version folders under its namespace location:
``<namespace>/<table>/v-<id>``.  A replacing write stages the whole result in
a fresh version folder and only then points the table at it, so readers see
either the old rows or the new ones, never a mix or a part.  A failed write
removes its own staged folder and leaves the table as it was.  Only version
folders that this module created are ever removed.

Write dispositions: ``truncate`` (replace rows and schema), ``append`` (add
rows matched by column name) and ``empty`` (append only into a table without
rows).  Create dispositions: ``if_needed`` and ``never``.
"""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import fs
from sluice.workspace import ensure_namespace, qualified, quote_ident

TRUNCATE, APPEND, EMPTY = "truncate", "append", "empty"
IF_NEEDED, NEVER = "if_needed", "never"
VERSION_PREFIX = "v-"

#: Groups the files of a table that merges rewrite in part.
BUCKET_COLUMN = "_bucket"

#: In such a table, the file that a row was loaded from, where loads replace the rows of changed files.
FILE_COLUMN = "_source_file"

#: In a table that grows by appends and is compacted, the append or compaction that wrote a row's file.
LOAD_COLUMN = "_load"


class TargetNotEmpty(RuntimeError):
    """A write-if-empty found rows in the target."""


class TargetMissing(RuntimeError):
    """A create-never write found no target table."""


def split_name(name: str) -> tuple[str, str]:
    namespace, _, table = name.rpartition(".")
    if not namespace:
        raise ValueError(f"table name must be qualified as namespace.table: {name!r}")
    return namespace, table


def table_location(spark: SparkSession, name: str) -> str | None:
    ident = _readable(spark, name)
    if ident is None:
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").collect()
    details = [r[0] for r in rows].index("# Detailed Table Information")  # the table's own columns stand above
    return next((r[1] for r in rows[details:] if r[0] == "Location"), None)


def version_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the next version of a table."""
    ns, table = split_name(name)
    base = ensure_namespace(spark, ns)
    return f"{base}/{table}/{VERSION_PREFIX}{uuid.uuid4().hex}"


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


#: Version folders that this process wrote, and by table the folders that its last publication replaced.
_written: set[str] = set()
_replaced: dict[str, list[str]] = {}


def stage(df: DataFrame, folder: str, fmt: str = "parquet", options: dict | None = None,
          partition_by: list[str] | None = None, arranged: bool = False) -> None:
    """Write the whole result to ``folder``; on any error remove what was written.

    ``arranged`` says that the rows already lie in the tasks that are to write them.
    """
    spark = df.sparkSession
    if partition_by and not arranged:  # few files for each partition, and more than one task for a large one
        df = df.hint("rebalance", *map(quote_ident, partition_by))
    try:
        df.write.format(fmt).options(**(options or {})).mode("errorifexists").partitionBy(*partition_by or []).save(folder)
    except BaseException:
        fs.delete_created(spark, folder)
        raise
    _written.add(_strip_scheme(folder))


def retire(spark: SparkSession, name: str, folders: list[str]) -> None:
    """Note which folders a publication of ``name`` replaced.

    Queries may still read them, so they stay until the next publication.  Only
    folders in versions that this process wrote are ever removed.
    """
    for folder in _replaced.pop(name, []):
        if any(_strip_scheme(folder).startswith(version) for version in _written):
            fs.delete_created(spark, folder)
    _replaced[name] = folders


def _beside(name: str, suffix: str) -> str:
    ns, table = split_name(name)
    return qualified(ns, f"{table}__{suffix}")


def _readable(spark: SparkSession, name: str) -> str | None:
    """The quoted name under which the table's rows can be read now.

    While a table with a new schema takes its place, or after a stop at that
    moment, the rows are found under the name that the table was moved to.
    """
    for ident in (qualified(*split_name(name)), _beside(name, "before")):
        if spark.catalog.tableExists(ident):
            return ident
    return None


def swap_in(spark: SparkSession, name: str) -> None:
    """Put the table created as ``<name>__next`` in the place of ``name``.

    The old table is moved aside first and dropped last, so every failure on
    the way leaves its rows under its own name, and a stop leaves them where
    :func:`read_table` and the next publication find them.
    """
    ident, following, before = qualified(*split_name(name)), _beside(name, "next"), _beside(name, "before")
    moved = spark.catalog.tableExists(ident)
    if moved:
        spark.sql(f"DROP TABLE IF EXISTS {before}")
        spark.sql(f"ALTER TABLE {ident} RENAME TO {before}")
    try:
        spark.sql(f"ALTER TABLE {following} RENAME TO {ident}")
    except BaseException:
        if moved:
            spark.sql(f"ALTER TABLE {before} RENAME TO {ident}")
        raise
    _tidy(lambda: spark.sql(f"DROP TABLE IF EXISTS {before}"))


def _tidy(work: Callable[[], object]) -> None:
    """Work after a publication: its failure may not undo or report as failed what readers already see."""
    try:
        work()
    except Exception as e:
        warnings.warn(f"left for the next publication to tidy: {e}")


def prepare_next(spark: SparkSession, name: str) -> str:
    """The free name for a table that is to replace ``name``; what a stopped publication left there is undone."""
    ident, following, before = qualified(*split_name(name)), _beside(name, "next"), _beside(name, "before")
    if spark.catalog.tableExists(before) and not spark.catalog.tableExists(ident):
        spark.sql(f"ALTER TABLE {before} RENAME TO {ident}")
    spark.sql(f"DROP TABLE IF EXISTS {following}")  # the tables are external, so no files go
    return following


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns by whose values the table's files are grouped into folders."""
    return [column.name for column in spark.catalog.listColumns(qualified(*split_name(name))) if column.isPartition]


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {qualified(*split_name(name))}").collect()}


def _create_partitioned(spark: SparkSession, ident: str, folder: str, schema: T.StructType, partition_by: list[str],
                        kept: dict[str, str], properties: dict[str, str]) -> None:
    columns = [field for field in schema.fields if field.name not in partition_by] + [schema[key] for key in partition_by]
    noted = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(f"CREATE TABLE {ident} ({T.StructType(columns).toDDL()}) USING parquet "
              f"PARTITIONED BY ({', '.join(map(quote_ident, partition_by))}) LOCATION '{folder}'"
              + (f" TBLPROPERTIES ({noted})" if noted else ""))
    spark.catalog.recoverPartitions(ident)
    if kept:
        spark.sql(f"ALTER TABLE {ident} ADD " + " ".join(
            f"PARTITION ({partition}) LOCATION '{place}'" for partition, place in kept.items()))


def publish_folder(spark: SparkSession, name: str, folder: str, df_schema_source: DataFrame,
                   partition_by: list[str] | None = None, kept: dict[str, str] | None = None,
                   replaced: list[str] | None = None, properties: dict[str, str] | None = None) -> None:
    """Point ``name`` at a fully written version folder, replacing rows and schema.

    The version before stays for queries that still read it.  A partitioned
    table may keep partitions of that version: ``kept`` maps them to their
    folders, and ``replaced`` then lists the folders that are no longer used.
    """
    ident, schema = qualified(*split_name(name)), df_schema_source.schema
    following, current = prepare_next(spark, name), table_location(spark, name)
    same = current and not partition_by and not partition_columns(spark, name) and (
        spark.table(ident).schema.simpleString() == schema.simpleString())
    if same:
        spark.sql(f"ALTER TABLE {ident} SET LOCATION '{folder}'")
    else:
        try:
            if partition_by:
                _create_partitioned(spark, following, folder, schema, partition_by, kept or {}, properties or {})
            else:
                spark.catalog.createTable(following, path=folder, source="parquet", schema=schema)
            swap_in(spark, name)
        except BaseException:
            spark.sql(f"DROP TABLE IF EXISTS {following}")
            raise
    _tidy(lambda: spark.catalog.refreshTable(ident))
    _tidy(lambda: retire(spark, name, replaced if replaced is not None else [current] if current else []))


def save_table(df: DataFrame, name: str, write: str = TRUNCATE, create: str = IF_NEEDED) -> int | None:
    """Save ``df`` as catalog table ``name`` under the given dispositions.

    Returns the number of rows written when it was observed during the write.
    """
    spark = df.sparkSession
    ns, table = split_name(name)
    ensure_namespace(spark, ns)
    exists = _readable(spark, name) is not None
    if not exists and create == NEVER:
        raise TargetMissing(f"table {name} does not exist and create disposition is 'never'")
    if write == EMPTY and exists and not read_table(spark, name).isEmpty():
        raise TargetNotEmpty(f"table {name} already holds rows")
    if write == TRUNCATE or not exists:
        return replace_table(df, name)
    return append_rows(df, name)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
    """Stage the whole result in a new version folder, then publish it."""
    spark = df.sparkSession
    folder = version_folder(spark, name)
    counted, counter = _with_row_count(df)
    stage(counted, folder, partition_by=partition_by)
    publish_or_discard(spark, name, folder, df, partition_by)
    return counter()


def publish_or_discard(spark: SparkSession, name: str, folder: str, df_schema_source: DataFrame,
                       partition_by: list[str] | None = None, **options) -> None:
    """Publish a staged folder; when that fails, remove it, unless the table points at it after all."""
    try:
        publish_folder(spark, name, folder, df_schema_source, partition_by, **options)
    except BaseException:
        if _strip_scheme(table_location(spark, name) or "").rstrip("/") != _strip_scheme(folder):
            fs.delete_created(spark, folder)
        raise


def append_rows(df: DataFrame, name: str) -> int:
    """Add rows to an existing table, matching columns by name."""
    spark = df.sparkSession
    ns, table = split_name(name)
    target_cols = read_table(spark, name).columns
    extra = set(df.columns) - set(target_cols)
    if extra:
        raise ValueError(f"columns {sorted(extra)} are not in table {name}")
    aligned = df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).alias(c) for c in target_cols])
    counted, counter = _with_row_count(aligned)
    counted.write.insertInto(qualified(ns, table))
    spark.catalog.refreshTable(f"{ns}.{table}")
    return counter()


def _with_row_count(df: DataFrame):
    """Attach an observation that counts rows as they are written."""
    from pyspark.sql import Observation

    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def rows() -> int:
        return int(obs.get.get("rows", 0))

    return observed, rows


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name; an empty table gives zero typed rows.

    The file listing is refreshed first, since writers in other sessions
    (such as streaming micro-batches) may have added files.  The columns by
    which merges find a table's files and rows are left out.
    """
    ident = _readable(spark, name) or qualified(*split_name(name))
    spark.catalog.refreshTable(ident)
    table = spark.table(ident)
    if BUCKET_COLUMN in table.columns:
        return table.drop(BUCKET_COLUMN, FILE_COLUMN)
    return table.drop(LOAD_COLUMN) if table.columns[-1:] == [LOAD_COLUMN] else table


def write_avro(df: DataFrame, folder: str, record_namespace: str | None = None,
               record_name: str = "topLevelRecord", compression: str = "deflate") -> None:
    """Write ``df`` as Avro files (deflate by default) with an optional record namespace."""
    from sluice.sources.files import avro_format

    writer = df.write.format(avro_format(df.sparkSession)).option("compression", compression)
    writer = writer.option("recordName", record_name)
    if record_namespace:
        writer = writer.option("recordNamespace", record_namespace)
    writer.mode("errorifexists").save(folder)


def load_avro_into_table(spark: SparkSession, folder: str, name: str, write: str = TRUNCATE,
                         create: str = IF_NEEDED) -> int | None:
    """Load only the '*.avro' files of ``folder`` into table ``name``."""
    from sluice.sources.files import read_avro

    return save_table(read_avro(spark, folder, glob="*.avro"), name, write, create)
