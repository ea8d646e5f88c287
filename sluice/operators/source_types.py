"""Type mapping from relational source columns to the warehouse types they load as."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# PostgreSQL type names (trimmed, lower-cased) and the Spark type each loads as.
POSTGRES_TYPES = {
    "integer": "int",
    "smallint": "smallint",
    "bigint": "bigint",
    "double precision": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp without time zone": "timestamp_ntz",
    "timestamp with time zone": "timestamp",
    "character varying": "string",
    "text": "string",
    "uuid": "string",
    "jsonb": "string",
    "bytea": "binary",
}

# MySQL type names (trimmed, lower-cased) and the Spark type each loads as.
MYSQL_TYPES = {
    "int": "int",
    "tinyint": "tinyint",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "datetime": "timestamp_ntz",
    "timestamp": "timestamp",
    "varchar": "string",
    "char": "string",
    "text": "string",
    "enum": "string",
    "json": "string",
    "blob": "binary",
}

# Parameterised decimals: numeric(p,s) in PostgreSQL, decimal(p,s) in MySQL.
_DECIMAL = {"postgresql": r"^numeric\(\s*(\d+)\s*,\s*(\d+)\s*\)$", "mysql": r"^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$"}


def _lookup(mapping: dict[str, str]):
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def spark_type_for(kind, data_type):
    """Spark type name for a source kind and database type, or null."""
    t = F.lower(F.trim(data_type))
    pg_dec = F.regexp_extract(t, _DECIMAL["postgresql"], 0) != ""
    my_dec = F.regexp_extract(t, _DECIMAL["mysql"], 0) != ""

    def decimal(pattern):
        return F.format_string(
            "decimal(%s,%s)", F.regexp_extract(t, pattern, 1), F.regexp_extract(t, pattern, 2)
        )

    return (
        F.when((kind == "postgresql") & pg_dec, decimal(_DECIMAL["postgresql"]))
        .when(kind == "postgresql", _lookup(POSTGRES_TYPES)[t])
        .when((kind == "mysql") & my_dec, decimal(_DECIMAL["mysql"]))
        .when(kind == "mysql", _lookup(MYSQL_TYPES)[t])
    )


def map_source_types(meta_tables: DataFrame, meta_columns: DataFrame) -> DataFrame:
    """One row per source column with the Spark type it will load as."""
    kinds = meta_tables.select("source_id", "source_kind").distinct()
    return meta_columns.join(kinds, "source_id", "left").select(
        "source_id",
        "table_catalog",
        "table_schema",
        "table_name",
        "column_name",
        "data_type",
        spark_type_for(F.col("source_kind"), F.col("data_type")).alias("spark_type"),
    )
