"""Readers for the file formats of a landing zone.

One function reads one folder as one table.  Only the files of the chosen
format are read: a ``pathGlobFilter`` built from the format (case-insensitive,
with the optional compression and part suffixes) keeps other files out of the
scan.  Spark's built-in codecs decode ``.gz`` and ``.snappy`` members.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import fs
from sluice.functions.paths import in_partition_tree
from sluice.workspace import new_folder

# Spark's built-in Avro file format, addressed by class name when the short
# name is not registered in the running session.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
CORRUPT = "_corrupt_record"
_GLOB_SPECIALS = set("[]{}*?\\")

#: The default parser loses the records after a malformed one; this one keeps each as its own corrupt record.
XML_PARSER = {"useLegacyXMLParser": "true"}


def avro_format(spark: SparkSession) -> str:
    """The usable Avro format name in this session (short name when available)."""
    try:
        spark.read.format("avro").schema("a int").load(spark.conf.get("spark.sql.warehouse.dir") + "/__none__")
    except Exception as e:  # analysis errors say whether the source is missing
        if "avro" in str(e).lower() and ("data source" in str(e).lower() or "DATA_SOURCE_NOT_FOUND" in str(e)):
            return AVRO_CLASS
    return "avro"


def escape_glob(path: str) -> str:
    """Escape glob characters so folder names like 'a[1]' are read literally."""
    return "".join("\\" + ch if ch in _GLOB_SPECIALS else ch for ch in path)


def _ci(text: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in text)


def format_glob(fmt: str) -> str:
    """File-name glob for one format, its compressed forms and named parts."""
    return f"*.{_ci(fmt)}{{,?{_ci('snappy')},?{_ci('gz')}}}{{,?{_ci('part')}*}}"


def source_path() -> Column:
    """The path of the file that a row was read from, as plain text."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


@dataclass(frozen=True)
class Selection:
    """Those files at any depth below a folder whose :func:`source_path` meets a condition.

    Spark lists the folder once and opens only these files.  A long list of
    paths would cost a listing task for each path, at every read.
    """

    folder: str
    condition: Column


#: Formats whose files hold their schema, which Spark takes from all that it lists, selected or not.
OWN_SCHEMA = ("parquet", "avro")


def partitioned_files(folder: str, fmt: str, depths: list[int]) -> Selection | list[str]:
    """The files of one format that lie below ``key=value`` subfolders of ``folder``, so many as ``depths`` says."""
    if fmt in OWN_SCHEMA:
        return [f"{escape_glob(folder)}{'/[^=]*=*' * depth}/{format_glob(fmt)}" for depth in depths]
    return Selection(folder, in_partition_tree(F.substring(source_path(), len(folder) + 2, 1 << 30)))


def selected_files(folder: str, fmt: str, paths: list[str]) -> Selection | list[str]:
    """Those files below ``folder`` that have the given paths."""
    if fmt in OWN_SCHEMA:
        return [escape_glob(path) for path in paths]
    return Selection(folder, source_path().isin(paths))


def _load(reader: DataFrameReader, fmt: str, folder: str | list[str] | Selection) -> DataFrame:
    """Read one folder by its literal name, a list of globs as it is, or the selected files."""
    reader = reader.format(fmt)
    if isinstance(folder, Selection):
        return reader.option("recursiveFileLookup", "true").load(escape_glob(folder.folder)).where(folder.condition)
    return reader.load(folder if isinstance(folder, list) else escape_glob(folder))


def read_parquet(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    return _load(spark.read.option("pathGlobFilter", format_glob("parquet")), "parquet", folder)


def read_avro(spark: SparkSession, folder: str | list[str], glob: str | None = None) -> DataFrame:
    return _load(spark.read.option("pathGlobFilter", glob or format_glob("avro")), avro_format(spark), folder)


def read_json(spark: SparkSession, folder: str | list[str] | Selection, schema: T.StructType | str | None = None,
              glob: str | None = None, options: dict | None = None) -> DataFrame:
    """JSON lines; unparseable lines become rows holding only ``_corrupt_record``."""
    options = {**(options or {}), "pathGlobFilter": glob or format_glob("json")}
    reader = spark.read.options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, **options)
    if schema is None and not isinstance(folder, list) and "multiline" not in {name.lower() for name in options}:
        # Inference by path lists every file in a task of its own; from the lines it needs no more tasks than the read.
        lines = _load(spark.read.options(**options), "text", folder).select("value")
        schema = reader.json(lines.rdd.map(lambda line: line[0])).schema
    if schema is not None:
        reader = reader.schema(schema)
    return _load(reader, "json", folder)


def read_csv(spark: SparkSession, folder: str | list[str] | Selection, schema: T.StructType | str | None = None,
             options: dict | None = None) -> DataFrame:
    """Header-less CSV as positional strings, RFC 4180 quoting, values untrimmed.

    Without a schema, the longest line of all files gives the number of columns;
    where the options set a header or ask for inferred types, Spark's own
    inference names and types the columns.
    """
    options = {"escape": '"', **(options or {})}
    own_schema = {"header", "inferschema", "multiline"} & {name.lower() for name in options}
    if schema is None and not own_schema:
        from sluice.operators.validation import csv_field_count

        separator = next((value for name, value in options.items() if name.lower() in ("sep", "delimiter")), ",")
        lines = _load(spark.read.option("pathGlobFilter", format_glob("csv")), "text", folder)
        width = lines.agg(F.max(csv_field_count(F.col("value"), separator))).first()[0] or 0
        schema = ", ".join(f"_c{n} string" for n in range(width)) or None
    reader = spark.read.options(pathGlobFilter=format_glob("csv"), **options)
    if schema is not None:
        reader = reader.schema(schema)
    return _load(reader, "csv", folder)


def read_text(spark: SparkSession, folder: str | list[str] | Selection) -> DataFrame:
    return _load(spark.read.option("pathGlobFilter", format_glob("txt")), "text", folder)


def _all_strings(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _all_strings(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_all_strings(dt.elementType), True)
    return T.StringType()


def _try_cast(col, dt: T.DataType):
    if isinstance(dt, T.StructType):
        return F.when(col.isNotNull(), F.struct(*[_try_cast(col[f.name], f.dataType).alias(f.name)
                                                   for f in dt.fields]))
    if isinstance(dt, T.ArrayType):
        return F.transform(col, lambda x: _try_cast(x, dt.elementType))
    if isinstance(dt, T.StringType):
        return col
    return col.try_cast(dt)


#: By this schema no element is valid, so a reader that checks it returns the text of every record as a corrupt one.
NOTHING_VALID = '<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"/>'


def _xml_schema(spark: SparkSession, folder: str | list[str] | Selection, options: dict) -> T.StructType:
    """The schema that Spark infers for the records of an XML folder.

    Inference by path reads all small files in one task, so the records are
    first read as texts, in as many tasks as any other read needs.
    """
    rules = f"{new_folder(spark, 'xml-rules')}.xsd"
    fs.write_text(spark, rules, NOTHING_VALID)
    try:
        records = _load(spark.read.options(rowValidationXSDPath=rules, **options).schema(
            f"{CORRUPT} string, _valid string"), "xml", folder)
        texts = records.select(F.coalesce(CORRUPT, "_valid"))  # Spark refuses to read the corrupt column alone
        return spark.read.options(**options).xml(texts.rdd.map(lambda text: text[0])).schema
    finally:
        fs.delete_created(spark, rules)


def read_xml(spark: SparkSession, folder: str | list[str] | Selection, row_tag: str,
             schema: T.StructType | None = None) -> DataFrame:
    """One row per ``row_tag`` element; malformed elements become corrupt records.

    With a declared schema, every leaf is read as text and then converted
    with ``try_cast``, so one badly typed field is null without nulling its
    neighbours.
    """
    options = {"rowTag": row_tag, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "pathGlobFilter": format_glob("xml"), **XML_PARSER}
    reader = spark.read.options(**options)
    if schema is None:
        return _load(reader.schema(_xml_schema(spark, folder, options)), "xml", folder)
    fields = [f for f in schema.fields if f.name != CORRUPT]
    text_schema = T.StructType([T.StructField(f.name, _all_strings(f.dataType), True) for f in fields]
                               + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = _load(reader.schema(text_schema), "xml", folder)
    return raw.select(*[_try_cast(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in fields], CORRUPT)


def read_format(spark: SparkSession, folder: str | list[str] | Selection, fmt: str, table_name: str) -> DataFrame:
    """Read ``folder`` with the reader of ``fmt`` (row tag = table name for XML)."""
    if fmt == "parquet":
        return read_parquet(spark, folder)
    if fmt == "avro":
        return read_avro(spark, folder)
    if fmt == "json":
        return read_json(spark, folder)
    if fmt == "csv":
        return read_csv(spark, folder)
    if fmt == "txt":
        return read_text(spark, folder)
    if fmt == "xml":
        return read_xml(spark, folder, table_name)
    if fmt == "xlsx":
        from sluice.sources.xlsx import read_xlsx

        return read_xlsx(spark, folder)
    raise ValueError(f"no reader for format {fmt!r}")
