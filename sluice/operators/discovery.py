"""Discovery: turn a source's metadata into a catalog of tables.

For a landing zone the input is an object listing (``path`` plus optional
``size_bytes`` / ``modified_at``); for a relational source it is the
information-schema tables collected from the database.  Every function is a
DataFrame transformation, so a listing of billions of objects is grouped and
voted on by executors; only one row per table ever needs to reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import paths as P
from sluice.workspace import work_root

# System schemas of a MySQL server, never copied.
MYSQL_SYSTEM_SCHEMAS = ("sys", "performance_schema", "information_schema", "mysql")


# ---------------------------------------------------------------- landing zone

def distinct_paths(listing: DataFrame) -> DataFrame:
    """One row per path: listings repeat rows when pages are retried."""
    return listing.dropDuplicates(["path"])


def annotate_paths(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Add table_name, rest (below the folder), format and file flags."""
    path = F.col("path")
    rest = P.below_folder(path, root)
    return (
        distinct_paths(listing)
        .withColumn("table_name", P.folder_of(path, root))
        .withColumn("rest", rest)
        .withColumn("is_placeholder", P.is_placeholder(path))
        .withColumn("is_marker", P.is_marker(path) & ~P.is_placeholder(path))
        .withColumn("format", P.file_format(path))
        .withColumn("is_partitioned", F.col("rest").contains("/") & P.in_partition_tree(F.col("rest")))
        .withColumn(
            "votes",
            F.col("table_name").isNotNull()
            & ~F.col("is_placeholder")
            & ~F.col("is_marker")
            & P.in_partition_tree(F.col("rest")),
        )
    )


def discover_folders(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Each child folder of ``root`` with the number of distinct paths under it."""
    return (
        distinct_paths(listing)
        .select(P.folder_of(F.col("path"), root).alias("table_name"))
        .where(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("n_paths"))
    )


def classify_files(listing: DataFrame) -> DataFrame:
    """Format of every listed file (not placeholders), null when unsupported."""
    return (
        distinct_paths(listing)
        .where(~P.is_placeholder(F.col("path")))
        .select("path", P.file_format(F.col("path")).alias("format"))
    )


def infer_folder_format(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Plurality format of each folder's voting files.

    Ties go to the smaller format name, with null last; folders without voting
    files get a null format and zero counts.
    """
    annotated = annotate_paths(listing, root)
    folders = annotated.where(F.col("table_name").isNotNull()).select("table_name").distinct()
    tally = (
        annotated.where("votes")
        .groupBy("table_name", "format")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("table_name").orderBy(F.desc("n"), F.asc_nulls_last("format"))
    ranked = tally.withColumn("total", F.sum("n").over(Window.partitionBy("table_name"))).withColumn(
        "rank", F.row_number().over(w)
    )
    winners = ranked.where("rank = 1").select(
        "table_name", "format", F.col("n").alias("votes"), (F.col("total") - F.col("n")).alias("files_ignored")
    )
    return folders.join(winners, "table_name", "left").select(
        "table_name",
        "format",
        F.coalesce("votes", F.lit(0)).cast("bigint").alias("votes"),
        F.coalesce("files_ignored", F.lit(0)).cast("bigint").alias("files_ignored"),
    )


def folder_plans(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Everything a load needs to know about each folder, from one pass over the listing.

    Returns ``table_name``, the winning ``format`` (as in
    :func:`infer_folder_format`), ``files_ignored``, the name of one compressed
    part file among those to read, and ``depths``: how many ``key=value``
    folders stand above those files.
    """
    path, votes = F.col("path"), F.col("votes")
    tally = annotate_paths(listing, root).where(F.col("table_name").isNotNull()).groupBy("table_name", "format").agg(
        F.count_if(votes).alias("n"), F.min(F.when(votes & P.is_compressed_part(path), path)).alias("part_file"),
        F.sort_array(F.collect_set(F.when(votes, F.size(F.split("rest", "/")) - 1))).alias("depths"))
    ranked = F.struct(-F.col("n"), F.col("format").isNull(), "format", "n", "part_file", "depths")
    best = tally.groupBy("table_name").agg(F.min(F.when(F.col("n") > 0, ranked)).alias("best"), F.sum("n").alias("total"))
    return best.select("table_name", "best.format", F.coalesce(F.col("total") - F.col("best.n"), F.lit(0)).alias("files_ignored"),
                       "best.part_file", F.coalesce("best.depths", F.array().cast("array<int>")).alias("depths"))


#: The folder value that stands for a missing one.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _value(text: Column) -> Column:
    return F.when(~text.isin("", NULL_PARTITION), text)


def partition_value(path: Column, key: str) -> Column:
    """The text after ``key=`` in a path of ``key=value`` folders; null if it is missing, empty or the null marker."""
    return _value(F.regexp_extract(path, rf"(?:^|/)\Q{key}\E=([^/]*)/", 1))


def partition_types(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """The type of each ``key=value`` folder key of each folder, from the paths of the files that a load reads.

    ``bigint`` if all values are whole numbers of at most 64 bits, ``date`` if
    all are real dates written yyyy-MM-dd, otherwise, or without values, ``string``.
    """
    winners = infer_folder_format(listing, root).select("table_name", "format")
    files = voting_files(listing, root).where("is_partitioned").join(winners, ["table_name", "format"])
    folders = files.select("table_name", F.explode(F.slice(F.split("rest", "/"), 1, F.size(F.split("rest", "/")) - 1)).alias(
        "folder")).distinct()
    value = F.col("value")
    values = folders.select("table_name", F.substring_index("folder", "=", 1).alias("key"),
                            _value(F.expr("substr(folder, instr(folder, '=') + 1)")).alias("value"))
    whole = value.rlike("^-?[0-9]+$") & value.try_cast("bigint").isNotNull()
    date = value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & value.try_cast("date").isNotNull()
    return values.groupBy("table_name", "key").agg(
        F.when(F.bool_and(F.when(value.isNotNull(), whole)), "bigint")
        .when(F.bool_and(F.when(value.isNotNull(), date)), "date").otherwise("string").alias("type"))


def filter_supported_folders(folder_formats: DataFrame) -> DataFrame:
    """Mark folders with a supported winner 'selected', the rest 'skipped'."""
    return folder_formats.select(
        "table_name",
        "format",
        F.when(F.col("format").isNotNull(), "selected").otherwise("skipped").alias("status"),
    )


def sanitize_target_names(folders: DataFrame) -> DataFrame:
    """Valid warehouse names for folders, flagging case-insensitive collisions."""
    named = folders.select("table_name").distinct().withColumn("target_name", P.sanitize_name(F.col("table_name")))
    w = Window.partitionBy(F.lower("target_name"))
    return named.withColumn("collision", F.count(F.lit(1)).over(w) > 1)


def ignored_files(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Every listed object a landing-zone load will not read, with the first reason."""
    annotated = annotate_paths(listing, root)
    winners = infer_folder_format(listing, root).select("table_name", F.col("format").alias("winner"))
    rest = F.col("rest")
    reason = (
        F.when(F.col("table_name").isNull(), "root_file")
        .when(F.col("is_placeholder"), "placeholder")
        .when(F.col("is_marker"), "marker")
        .when(~P.in_partition_tree(rest), "nested_folder")
        .when(F.col("format").isNull(), "unsupported_format")
        .when(F.col("winner").isNull() | (F.col("format") != F.col("winner")), "minority_format")
        .when(P.is_compressed_part(F.col("path")), "compressed_part")
    )
    return (
        annotated.join(winners, "table_name", "left")
        .select("path", "table_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def voting_files(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """Data files that take part in a folder's format vote."""
    return annotate_paths(listing, root).where("votes")


def partition_values(listing: DataFrame, root: str = "landing/") -> DataFrame:
    """One row per file and key=value folder between the table folder and the file."""
    annotated = annotate_paths(listing, root).where(~F.col("is_placeholder") & F.col("is_partitioned"))
    segs = F.slice(F.split("rest", "/"), 1, F.size(F.split("rest", "/")) - 1)
    return (
        annotated.select("path", "table_name", F.explode(segs).alias("seg"))
        .select(
            "path",
            "table_name",
            F.substring_index("seg", "=", 1).alias("part_key"),
            F.expr("substr(seg, instr(seg, '=') + 1)").alias("part_value"),
        )
    )


# ---------------------------------------------------------- relational catalogs

def discover_postgres_tables(meta_tables: DataFrame, schema: str = "public") -> DataFrame:
    """Tables and views of one schema of each PostgreSQL source."""
    return meta_tables.where((F.col("source_kind") == "postgresql") & (F.col("table_schema") == schema)).select(
        "source_id",
        F.col("table_catalog").alias("database_name"),
        "table_schema",
        "table_name",
        "table_type",
    )


_TABLE_KEY = ["source_id", "table_catalog", "table_schema", "table_name"]


def discover_primary_keys(meta_tables: DataFrame, constraints: DataFrame, key_columns: DataFrame,
                          schema: str = "public") -> DataFrame:
    """Comma-joined primary-key columns (sorted by name) of each discovered table."""
    tables = discover_postgres_tables(meta_tables, schema)
    pk = constraints.where(F.col("constraint_type") == "PRIMARY KEY").select(*_TABLE_KEY, "constraint_name")
    cols = (
        pk.join(key_columns.select(*_TABLE_KEY, "constraint_name", "column_name"), _TABLE_KEY + ["constraint_name"])
        .groupBy(*_TABLE_KEY)
        .agg(F.array_join(F.array_sort(F.collect_list("column_name")), ",").alias("primary_key"))
        .withColumnRenamed("table_catalog", "database_name")
    )
    return tables.join(cols, ["source_id", "database_name", "table_schema", "table_name"], "left").select(
        "source_id", "database_name", "table_name", F.coalesce("primary_key", F.lit("")).alias("primary_key")
    )


def discover_columns(meta_tables: DataFrame, columns: DataFrame, schema: str = "public") -> DataFrame:
    """Comma-joined column names of each discovered table, in ordinal order."""
    tables = discover_postgres_tables(meta_tables, schema)
    listed = (
        columns.groupBy(*_TABLE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("cols"))
        .select(
            "source_id",
            F.col("table_catalog").alias("database_name"),
            "table_schema",
            "table_name",
            F.array_join(F.col("cols.column_name"), ",").alias("column_names"),
        )
    )
    return tables.join(listed, ["source_id", "database_name", "table_schema", "table_name"], "left").select(
        "source_id", "database_name", "table_name", F.coalesce("column_names", F.lit("")).alias("column_names")
    )


def discover_mysql_tables(meta_tables: DataFrame) -> DataFrame:
    """Tables and views of each MySQL source outside the system schemas."""
    return meta_tables.where(
        (F.col("source_kind") == "mysql") & ~F.col("table_schema").isin(*MYSQL_SYSTEM_SCHEMAS)
    ).select(
        "source_id",
        F.col("table_schema").alias("database_name"),
        F.lit("").alias("table_schema"),
        "table_name",
        "table_type",
        F.lit("").alias("primary_key"),
        F.lit("").alias("column_names"),
        F.col("table_rows").alias("row_estimate"),
    )


def source_catalog(meta_tables: DataFrame) -> DataFrame:
    """Discovered tables of every relational source, PostgreSQL and MySQL alike."""
    pg = discover_postgres_tables(meta_tables).select("source_id", "database_name", "table_schema", "table_name",
                                                       "table_type")
    my = discover_mysql_tables(meta_tables).select("source_id", "database_name", "table_schema", "table_name",
                                                   "table_type")
    return pg.unionByName(my)


def filter_catalog_database(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep each step's requested database (case ignored), or all when none matches.

    ``steps`` has step_id, source_id and source_database; ``catalog`` is
    :func:`source_catalog`.  The match flag is computed per step with a window,
    so no step's catalog is ever collected.
    """
    joined = steps.select("step_id", "source_id", "source_database").join(catalog, "source_id")
    hit = F.coalesce(F.lower("database_name") == F.lower("source_database"), F.lit(False))
    flagged = joined.withColumn("hit", hit).withColumn(
        "any_hit", F.max(F.col("hit").cast("int")).over(Window.partitionBy("step_id")) == 1
    )
    return flagged.where(F.col("hit") | ~F.col("any_hit")).select(
        "step_id", "source_id", "database_name", "table_schema", "table_name"
    )


def tables_without_key(meta_tables: DataFrame, constraints: DataFrame) -> DataFrame:
    """Base tables in scope that lack a primary key, noting whether a UNIQUE one exists."""
    in_scope = meta_tables.where(
        (F.col("table_type") == "BASE TABLE")
        & (
            ((F.col("source_kind") == "postgresql") & (F.col("table_schema") == "public"))
            | ((F.col("source_kind") == "mysql") & ~F.col("table_schema").isin(*MYSQL_SYSTEM_SCHEMAS))
        )
    ).select(*_TABLE_KEY)
    flags = constraints.groupBy(*_TABLE_KEY).agg(
        F.max((F.col("constraint_type") == "PRIMARY KEY").cast("int")).alias("has_pk"),
        F.max((F.col("constraint_type") == "UNIQUE").cast("int")).alias("has_unique"),
    )
    return (
        in_scope.join(flags, _TABLE_KEY, "left")
        .where(F.coalesce("has_pk", F.lit(0)) == 0)
        .select(*_TABLE_KEY, (F.coalesce("has_unique", F.lit(0)) == 1).alias("has_unique"))
    )


def largest_tables(meta_tables: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` base tables per source by row estimate (a top-k report)."""
    w = Window.partitionBy("source_id").orderBy(
        F.desc("table_rows"), F.asc("table_catalog"), F.asc("table_schema"), F.asc("table_name")
    )
    return (
        meta_tables.where((F.col("table_type") == "BASE TABLE") & F.col("table_rows").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("source_id", "rank", "table_catalog", "table_schema", "table_name", "table_rows")
    )


def fk_load_order(meta_tables: DataFrame, constraints: DataFrame) -> DataFrame:
    """Load level of every table so that referenced tables load first.

    Level 0 has no foreign keys to known tables; otherwise 1 + the greatest
    level referenced.  Tables on a cycle, or depending on one, stay null.  The
    levels are settled one frontier at a time: each round is a join of the
    unresolved edges with the resolved tables, and the loop ends when a round
    resolves nothing, so the number of rounds is the depth of the graph.
    """
    work_root(meta_tables.sparkSession)
    nodes = meta_tables.select(*_TABLE_KEY).distinct()
    scope = ["source_id", "table_catalog", "table_schema"]
    edges = (
        constraints.where((F.col("constraint_type") == "FOREIGN KEY") & F.col("referenced_table").isNotNull())
        .where(F.col("referenced_table") != F.col("table_name"))
        .select(*_TABLE_KEY, F.col("referenced_table").alias("ref"))
        .join(nodes.select(*scope, F.col("table_name").alias("ref")), scope + ["ref"])
        .distinct()
    )
    edges = edges.checkpoint()
    has_out = edges.select(*_TABLE_KEY).distinct()
    resolved = nodes.join(has_out, _TABLE_KEY, "left_anti").withColumn("load_level", F.lit(0))
    resolved = resolved.checkpoint()
    while True:
        ref_levels = resolved.select(*scope, F.col("table_name").alias("ref"), F.col("load_level").alias("ref_level"))
        status = (
            edges.join(ref_levels, scope + ["ref"], "left")
            .groupBy(*_TABLE_KEY)
            .agg(F.count(F.lit(1)).alias("n_refs"), F.count("ref_level").alias("n_done"),
                 F.max("ref_level").alias("deepest"))
        )
        frontier = (
            status.where(F.col("n_refs") == F.col("n_done"))
            .join(resolved.select(*_TABLE_KEY), _TABLE_KEY, "left_anti")
            .select(*_TABLE_KEY, (F.col("deepest") + 1).cast("int").alias("load_level"))
            .checkpoint()
        )
        if frontier.isEmpty():
            break
        resolved = resolved.unionByName(frontier).checkpoint()
    return nodes.join(resolved, _TABLE_KEY, "left").select(*_TABLE_KEY, F.col("load_level").cast("int"))
