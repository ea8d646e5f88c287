"""Column expressions over object paths of a landing zone.

A landing zone is a root prefix (``landing/``) whose child folders are tables.
These helpers turn a ``path`` column into the pieces the discovery jobs need:
the table folder, the part below it, the last segment and the data format the
file name announces.  All of them are built-in Spark expressions, so they run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data formats recognised in file names, as the group of the name pattern.
SUPPORTED_FORMATS = ("avro", "parquet", "xml", "json", "xls", "xlsx", "csv", "txt")

# The full-name pattern: any text, a dot, a format, then optionally any one
# character and 'snappy' or 'gz', then optionally any one character, 'part'
# and any text.  Greedy leading text makes the last matching format win.
FORMAT_PATTERN = r"^(.*)\.(avro|parquet|xml|json|xls|xlsx|csv|txt)(.(snappy|gz))?(.part.*)?$"

# A gzip member split into parts ('.gz', one character, 'part'); Spark cannot
# decode such a file as a member of a table.
COMPRESSED_PART_PATTERN = r"\.gz.part"

# A partition subfolder of the form key=value.
PARTITION_SEGMENT = r"[^/=]+=[^/]*"


def _java_quote(text: str) -> str:
    return r"\Q" + text + r"\E"


def folder_of(path: Column, root: str = "landing/") -> Column:
    """Table folder: the text between ``root`` and the next '/' (null if none)."""
    return F.nullif(F.regexp_extract(path, "^" + _java_quote(root) + "([^/]+)/", 1), F.lit(""))


def below_folder(path: Column, root: str = "landing/") -> Column:
    """What follows ``root<folder>/`` in the path ('' for the folder itself)."""
    return F.regexp_extract(path, "^" + _java_quote(root) + "[^/]+/(.*)$", 1)


def last_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def file_format(path: Column) -> Column:
    """Format announced by the lower-cased file name, or null."""
    return F.nullif(F.regexp_extract(F.lower(path), FORMAT_PATTERN, 2), F.lit(""))


def is_placeholder(path: Column) -> Column:
    return path.endswith("/")


def is_marker(path: Column) -> Column:
    """Hidden or marker file: the last segment starts with '_' or '.'."""
    seg = last_segment(path)
    return seg.startswith("_") | seg.startswith(".")


def in_partition_tree(rest: Column) -> Column:
    """True when every folder between the table folder and the file is key=value."""
    return rest.rlike("^(" + PARTITION_SEGMENT + "/)*[^/]+$")


def is_compressed_part(path: Column) -> Column:
    return F.lower(path).rlike(COMPRESSED_PART_PATTERN)


def sanitize_name(name: Column) -> Column:
    """Replace each code point outside [A-Za-z0-9_] by one '_' (case kept)."""
    return F.regexp_replace(name, "[^A-Za-z0-9_]", "_")
