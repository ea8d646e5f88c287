"""Checks on landing-zone content: reconciliation, corrupt records, CSV shape,
JSON schemas and type conflicts, XML row tags.

Text checks run on decoded lines (``path``, ``line_no``, ``line``) with
built-in string and regex functions; only the recursive JSON walk of
:func:`json_field_kinds` is a vectorized pandas UDF.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import paths as P
from sluice.operators import sinks as W
from sluice.sources import files as S


# ------------------------------------------------------------ reconcile

def digest(df: DataFrame) -> DataFrame:
    """Row count and an order-independent checksum of all rows (one row)."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    cols += [c.isNull() for c in cols]  # hashes skip nulls, so their places are hashed too
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.concat_ws(":", F.coalesce(F.sum(h1), F.lit(0)).cast("string"),
                    F.coalesce(F.sum(h2), F.lit(0)).cast("string")).alias("checksum"),
    )


def reconcile(spark: SparkSession, root: str, report: DataFrame, plan: list[dict] | None = None,
              threads: int = 4) -> DataFrame:
    """Compare every loaded table with its source files read again, ``threads`` tables at a time.

    With the ``plan`` of the load, the zone is not listed and planned once more.
    """
    from sluice.operators.ingest import LOADED, folder_reader, plan_landing_zone

    loaded = report.where(F.col("status") == LOADED).collect()
    plans = {p["table_name"]: p for p in (plan_landing_zone(spark, root) if plan is None else plan)}

    def compare(r: Row) -> tuple:
        source = folder_reader(spark, plans[r["table_name"]])()
        target = W.read_table(spark, r["target"]).select(*source.columns)
        s, t = digest(source).first(), digest(target).first()
        return (r["table_name"], s["rows"], t["rows"], s["checksum"], t["checksum"],
                s["rows"] == t["rows"] and s["checksum"] == t["checksum"])

    with ThreadPoolExecutor(max(1, threads)) as pool:
        rows = list(pool.map(compare, loaded))
    return spark.createDataFrame(
        rows,
        "table_name string, source_rows bigint, target_rows bigint, source_checksum string, "
        "target_checksum string, matches boolean",
    )


# ------------------------------------------------------- corrupt records

def corrupt_records(spark: SparkSession, json_folders: dict[str, str], xml_folders: dict[str, str]) -> DataFrame:
    """Raw text of every record the JSON and XML readers cannot parse.

    The reads are checkpointed before filtering on the corrupt-record
    column, as Spark requires for raw-file queries on that column alone.
    """
    parts = []
    for name, folder in json_folders.items():
        df = S.read_json(spark, folder, glob="*.json")
        parts.append(_corrupt_only(df, name))
    for tag, folder in xml_folders.items():
        df = S.read_xml(spark, folder, tag)
        parts.append(_corrupt_only(df, tag))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _corrupt_only(df: DataFrame, name: str) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("corrupt_record", T.StringType())])
    if S.CORRUPT not in df.columns:
        return df.sparkSession.createDataFrame([], schema)
    saved = df.checkpoint()
    return saved.where(F.col(S.CORRUPT).isNotNull()).select(F.lit(name).alias("table_name"),
                                                            F.col(S.CORRUPT).alias("corrupt_record"))


# ------------------------------------------------------------ JSON

def json_folder_schemas(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Schema Spark infers for each JSON folder, one row per top-level column."""
    rows = []
    for name, folder in folders.items():
        schema = S.read_json(spark, folder, glob="*.{json,json.gz}").schema
        rows += [(name, f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def _kind(v) -> str:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _walk(value, path: str, out: list) -> None:
    if value is None:
        return
    if path:
        out.append({"field": path, "kind": _kind(value)})
    if isinstance(value, dict):
        for k, v in value.items():
            _walk(v, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list):
        for v in value:
            _walk(v, f"{path}[]", out)


def _field_kinds(lines: pd.Series) -> pd.Series:
    """Every (field path, value kind) of each JSON object line; [] when unparseable."""
    result = []
    for line in lines:
        out: list = []
        try:
            doc = json.loads(line, parse_float=float, parse_constant=lambda c: float("nan"))
        except (ValueError, TypeError):
            doc = None
        if isinstance(doc, dict):
            _walk(doc, "", out)
        result.append(out)
    return pd.Series(result)


def json_field_kinds(line):
    """Column of (field, kind) structs for a column of JSON lines (vectorized UDF)."""
    udf = F.pandas_udf(_field_kinds, "array<struct<field:string,kind:string>>")
    return udf(line)


def json_lines(lines: DataFrame, folders: tuple[str, ...], root: str = "landing/") -> DataFrame:
    """Non-blank lines of the '.json' and '.json.gz' files of the given folders."""
    folder = P.folder_of(F.col("path"), root)
    return lines.withColumn("table_name", folder).where(
        F.col("table_name").isin(*folders)
        & (F.col("path").endswith(".json") | F.col("path").endswith(".json.gz"))
        & (F.trim(F.col("line")) != "")
    )


def json_type_conflicts(lines: DataFrame, folders: tuple[str, ...]) -> DataFrame:
    kinds = json_lines(lines, folders).select("table_name", F.explode(json_field_kinds("line")).alias("k"))
    return (
        kinds.groupBy("table_name", F.col("k.field").alias("field"))
        .agg(F.array_sort(F.collect_set("k.kind")).alias("kinds"), F.count(F.lit(1)).alias("n_values"))
        .where(F.size("kinds") >= 2)
    )


def _inferred_json_schema(lines: DataFrame) -> T.StructType:
    """Schema Spark's JSON reader infers for a column of JSON lines.

    The lines are written once as text under the work root and read back
    with the JSON reader, so inference runs on the executors.
    """
    from sluice import fs
    from sluice.workspace import new_folder

    spark = lines.sparkSession
    folder = new_folder(spark, "json-lines")
    try:
        lines.write.text(folder)
        return spark.read.json(folder).schema
    finally:
        fs.delete_created(spark, folder)


def quarantine_json_lines(lines: DataFrame, folders: tuple[str, ...], namespace: str) -> DataFrame:
    """Split JSON lines into parsed objects and quarantined bad lines, per folder.

    Good lines are parsed with the schema Spark infers over them; every
    other non-blank line goes to ``<folder>_quarantine`` with its location.
    Returns the union of the quarantine tables.
    """
    spark = lines.sparkSession
    cand = json_lines(lines, folders).withColumn("doc", F.expr("try_parse_json(line)"))
    is_object = F.coalesce(F.expr("schema_of_variant(doc)").startswith("OBJECT"), F.lit(False))
    marked = cand.withColumn("ok", is_object).checkpoint()
    outs = []
    for name in folders:
        mine = marked.where(F.col("table_name") == name)
        good = mine.where("ok").select("line")
        schema = _inferred_json_schema(good) if not good.isEmpty() else None
        if schema is not None:
            parsed = good.select(F.from_json("line", schema).alias("r")).select("r.*")
            W.replace_table(parsed, f"{namespace}.{name}")
        bad = mine.where(~F.col("ok")).select("table_name", "path", "line_no", "line")
        W.replace_table(bad, f"{namespace}.{name}_quarantine")
        outs.append(spark.read.parquet(W.table_location(spark, f"{namespace}.{name}_quarantine")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


# ------------------------------------------------------------ CSV

def csv_field_count(line, separator: str = ","):
    """Fields of a CSV line under RFC 4180 quoting (0 for an empty line)."""
    separator = rf"\Q{separator}\E"
    # A quoted section opening a field, once doubled quotes are gone: the quote, any text, then the closing quote or line end.
    quoted = rf'(^|{separator})"[^"]*+(?:"|$)'
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), quoted, "$1")
    return F.when(line == "", F.lit(0)).otherwise(F.regexp_count(unquoted, F.lit(separator)) + 1).cast("int")


def csv_files(lines: DataFrame, folders: tuple[str, ...], root: str = "landing/") -> DataFrame:
    return lines.withColumn("table_name", P.folder_of(F.col("path"), root)).where(
        F.col("table_name").isin(*folders) & F.lower(F.col("path")).endswith(".csv")
    )


def csv_ragged_rows(lines: DataFrame, folders: tuple[str, ...]) -> DataFrame:
    """Lines whose field count differs from the most frequent count of their file."""
    counted = csv_files(lines, folders).withColumn("n_fields", csv_field_count(F.col("line")))
    freq = counted.groupBy("path", "n_fields").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("path").orderBy(F.desc("n"), F.asc("n_fields"))
    expected = freq.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "path", F.col("n_fields").alias("expected")
    )
    return counted.join(expected, "path").where(F.col("n_fields") != F.col("expected")).select(
        "path", "line_no", "n_fields", "expected"
    )


def csv_header_rows(lines: DataFrame, folders: tuple[str, ...]) -> DataFrame:
    """Files whose first line's first field is not an optionally signed integer."""
    first = csv_files(lines, folders).where(F.col("line_no") == 1)
    quoted = F.regexp_extract("line", r'^"([^"]*+)"(?!")', 1)  # a field with a quote in it is no number
    plain = F.regexp_extract("line", r"^([^,]*)", 1)
    field = F.trim(F.when(F.col("line").startswith('"'), quoted).otherwise(plain))
    return first.where(~field.rlike(r"^[+-]?[0-9]+$")).select("path", "line")


# ------------------------------------------------------------ XML

def xml_row_tag_check(lines: DataFrame, root: str = "landing/") -> DataFrame:
    """Per all-XML folder, how many elements are named exactly like the folder."""
    with_folder = lines.withColumn("table_name", P.folder_of(F.col("path"), root)).where(
        F.col("table_name").isNotNull()
    )
    pattern = F.concat(F.lit("<\\Q"), F.col("table_name"), F.lit("\\E[\\s/>]"))
    per_line = with_folder.select(
        "table_name", F.col("path").endswith(".xml").alias("is_xml"),
        F.regexp_count(F.col("line"), pattern).alias("n")
    )
    agg = per_line.groupBy("table_name").agg(
        F.bool_and("is_xml").alias("all_xml"), F.sum("n").cast("bigint").alias("matching_elements")
    )
    return agg.where("all_xml").select(
        "table_name", "matching_elements",
        F.when(F.col("matching_elements") > 0, "ok").otherwise("no_match").alias("status"),
    )
