"""Jobs over a landing-zone object listing (table ``object_listing``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import discovery as D
from sluice.operators import listing_reports as R
from sluice.plans.tables import read_table

ROOT = "landing/"


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "object_listing")


def discover_folders(spark: SparkSession, folder: str) -> DataFrame:
    return D.discover_folders(_listing(spark, folder), ROOT)


def classify_files(spark: SparkSession, folder: str) -> DataFrame:
    return D.classify_files(_listing(spark, folder))


def infer_folder_format(spark: SparkSession, folder: str) -> DataFrame:
    return D.infer_folder_format(_listing(spark, folder), ROOT)


def filter_supported_folders(spark: SparkSession, folder: str) -> DataFrame:
    return D.filter_supported_folders(D.infer_folder_format(_listing(spark, folder), ROOT))


def sanitize_target_names(spark: SparkSession, folder: str) -> DataFrame:
    return D.sanitize_target_names(D.discover_folders(_listing(spark, folder), ROOT))


def ignored_files_report(spark: SparkSession, folder: str) -> DataFrame:
    return D.ignored_files(_listing(spark, folder), ROOT)


def partition_folder_values(spark: SparkSession, folder: str) -> DataFrame:
    return D.partition_values(_listing(spark, folder), ROOT)


def landing_zone_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return R.inventory(_listing(spark, folder), ROOT)


def detect_new_files_since_mark(spark: SparkSession, folder: str,
                                mark: dt.datetime = dt.datetime(2025, 3, 1)) -> DataFrame:
    return R.changed_since(_listing(spark, folder), mark, ROOT)


def landing_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_arrivals(_listing(spark, folder), ROOT)


def approx_file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.size_quantiles(_listing(spark, folder), ROOT)


# DuckDB SQL stating the same results over the raw listing, used as test oracles.
_ANNOTATED_PATHS_SQL = r"""
WITH p AS (SELECT DISTINCT path, size_bytes, modified_at FROM object_listing),
a AS (
  SELECT path, size_bytes, modified_at,
    nullif(regexp_extract(path, '^landing/([^/]+)/', 1), '') AS table_name,
    regexp_extract(path, '^landing/[^/]+/(.*)$', 1) AS rest,
    ends_with(path, '/') AS placeholder,
    (NOT ends_with(path, '/')) AND (starts_with(string_split(path, '/')[-1], '_')
      OR starts_with(string_split(path, '/')[-1], '.')) AS marker,
    nullif(regexp_extract(lower(path),
      '^(.*)\.(avro|parquet|xml|json|xls|xlsx|csv|txt)(.(snappy|gz))?(.part.*)?$', 2), '') AS format
  FROM p),
v AS (
  SELECT *, table_name IS NOT NULL AND NOT placeholder AND NOT marker
            AND regexp_full_match(rest, '([^/=]+=[^/]*/)*[^/]+') AS votes
  FROM a),
tally AS (SELECT table_name, format, count(*) AS n FROM v WHERE votes GROUP BY ALL),
ranked AS (
  SELECT table_name, format, n, sum(n) OVER (PARTITION BY table_name) AS total,
         row_number() OVER (PARTITION BY table_name ORDER BY n DESC, format ASC NULLS LAST) AS rk
  FROM tally),
folders AS (SELECT DISTINCT table_name FROM v WHERE table_name IS NOT NULL),
winners AS (
  SELECT f.table_name, r.format, coalesce(r.n, 0)::BIGINT AS votes, coalesce(r.total - r.n, 0)::BIGINT AS files_ignored
  FROM folders f LEFT JOIN ranked r ON r.table_name = f.table_name AND r.rk = 1)
"""

DISCOVER_FOLDERS_SQL = _ANNOTATED_PATHS_SQL + """
SELECT table_name, count(*) AS n_paths FROM v WHERE table_name IS NOT NULL GROUP BY table_name
"""

CLASSIFY_FILES_SQL = _ANNOTATED_PATHS_SQL + "SELECT path, format FROM v WHERE NOT placeholder"

INFER_FOLDER_FORMAT_SQL = _ANNOTATED_PATHS_SQL + "SELECT * FROM winners"

FILTER_SUPPORTED_FOLDERS_SQL = _ANNOTATED_PATHS_SQL + """
SELECT table_name, format, CASE WHEN format IS NOT NULL THEN 'selected' ELSE 'skipped' END AS status FROM winners
"""

SANITIZE_TARGET_NAMES_SQL = _ANNOTATED_PATHS_SQL + r"""
, n AS (SELECT table_name, regexp_replace(table_name, '[^A-Za-z0-9_]', '_', 'g') AS target_name FROM folders)
SELECT table_name, target_name, count(*) OVER (PARTITION BY lower(target_name)) > 1 AS collision FROM n
"""

LANDING_ZONE_INVENTORY_SQL = _ANNOTATED_PATHS_SQL + """
SELECT table_name,
  count(*) FILTER (WHERE NOT placeholder) AS n_files,
  coalesce(sum(size_bytes) FILTER (WHERE NOT placeholder), 0)::BIGINT AS total_bytes,
  max(modified_at) FILTER (WHERE NOT placeholder) AS newest,
  count(*) FILTER (WHERE NOT placeholder AND format IS NULL) AS n_unsupported
FROM v WHERE table_name IS NOT NULL GROUP BY table_name
"""

LANDING_DAILY_ARRIVALS_SQL = _ANNOTATED_PATHS_SQL + """
SELECT table_name, CAST(modified_at AS DATE) AS day, count(*) AS files, sum(size_bytes)::BIGINT AS bytes
FROM v WHERE table_name IS NOT NULL AND NOT placeholder GROUP BY ALL
"""

DETECT_NEW_FILES_SINCE_MARK_SQL = _ANNOTATED_PATHS_SQL + """
SELECT table_name, path, size_bytes, modified_at FROM v
WHERE votes AND modified_at > TIMESTAMP '2025-03-01 00:00:00'
"""

PARTITION_FOLDER_VALUES_SQL = _ANNOTATED_PATHS_SQL + """
, s AS (
  SELECT path, table_name, unnest(string_split(rest, '/')[1:len(string_split(rest, '/')) - 1]) AS seg
  FROM v WHERE NOT placeholder AND table_name IS NOT NULL AND contains(rest, '/')
    AND regexp_full_match(rest, '([^/=]+=[^/]*/)*[^/]+'))
SELECT path, table_name, split_part(seg, '=', 1) AS part_key, substr(seg, strpos(seg, '=') + 1) AS part_value FROM s
"""

IGNORED_FILES_REPORT_SQL = _ANNOTATED_PATHS_SQL + r"""
, r AS (
  SELECT v.path, v.table_name,
    CASE WHEN v.table_name IS NULL THEN 'root_file'
         WHEN placeholder THEN 'placeholder'
         WHEN marker THEN 'marker'
         WHEN NOT regexp_full_match(rest, '([^/=]+=[^/]*/)*[^/]+') THEN 'nested_folder'
         WHEN v.format IS NULL THEN 'unsupported_format'
         WHEN w.format IS NULL OR v.format <> w.format THEN 'minority_format'
         WHEN regexp_matches(lower(v.path), '\.gz.part') THEN 'compressed_part'
    END AS reason
  FROM v LEFT JOIN winners w ON v.table_name = w.table_name)
SELECT * FROM r WHERE reason IS NOT NULL
"""
