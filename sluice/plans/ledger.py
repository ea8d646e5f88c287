"""Jobs over repeated extracts of a source ledger table (``ledger_rows``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import incremental as I
from sluice.operators import profiling as PR
from sluice.operators import sinks as W
from sluice.operators import versions as V
from sluice.plans.tables import read_table

# First hourly run of the ledger's incremental schedule.
SCHEDULE_START = dt.datetime(2025, 1, 1, 1, 0, 0)
# Number of JDBC-style range partitions planned over the entry key.
KEY_PARTITIONS = 16
# Seed of the preview sample, so the same data gives the same rows.
SAMPLE_SEED = 20250101


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_rows")


def plan_jdbc_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return PR.range_partition_plan(_ledger(spark, folder), "entry_id", KEY_PARTITIONS)


def upsert_latest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole extract into a current-state table, then merge it again."""
    target = "wh.ledger_current"
    ledger = _ledger(spark, folder)
    spark.sql("DROP TABLE IF EXISTS wh.ledger_current")
    V.merge_latest(ledger, target)
    V.merge_latest(ledger, target)
    return W.read_table(spark, target)


def latest_entries(spark: SparkSession, folder: str) -> DataFrame:
    return V.latest_versions(_ledger(spark, folder))


def dedupe_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    return V.dedupe_extracts(_ledger(spark, folder))


def account_daily_net(spark: SparkSession, folder: str) -> DataFrame:
    current = V.latest_versions(_ledger(spark, folder))
    return PR.account_daily_net(current)


def _load_incrementally(ledger: DataFrame, target: str, cursor: str, stop_once: bool = False) -> DataFrame:
    """Fill ``target`` in two goes, the second of which starts from the mark that the first one left.

    With ``stop_once`` each go is first stopped before it publishes, then started again.
    """
    spark = ledger.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    I.create_incremental_target(spark, target, ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in ledger.schema.fields))
    end = I.schedule_end(ledger)
    if end is not None:
        halfway = SCHEDULE_START + dt.timedelta(hours=(end - SCHEDULE_START) // dt.timedelta(hours=2))
        for until in sorted({max(halfway, SCHEDULE_START), max(end, SCHEDULE_START)}):
            for stopped in (True, False) if stop_once else (False,):
                try:
                    I.catch_up(ledger, target, cursor, SCHEDULE_START, until, fail_before_publish=stopped)
                except InterruptedError:
                    pass
    return W.read_table(spark, target).drop("run")


def ingest_incremental_time(spark: SparkSession, folder: str) -> DataFrame:
    """Append the entries updated since the last load, as an hourly schedule does."""
    return _load_incrementally(_ledger(spark, folder), "wh.ledger_by_time", "updated_at")


def ingest_incremental_key(spark: SparkSession, folder: str) -> DataFrame:
    """Append the entries with new ids, as an hourly schedule does."""
    return _load_incrementally(_ledger(spark, folder), "wh.ledger_by_key", "entry_id")


def late_rows_below_mark(spark: SparkSession, folder: str) -> DataFrame:
    return I.missed_rows(_ledger(spark, folder), "updated_at", SCHEDULE_START)


def full_reload_vs_incremental_diff(spark: SparkSession, folder: str) -> DataFrame:
    ledger = _ledger(spark, folder)
    target = I.appended_rows(ledger, "updated_at", SCHEDULE_START)
    current = V.latest_versions(ledger)
    return PR.stale_entries(current, target)


def approx_distinct_per_column(spark: SparkSession, folder: str) -> DataFrame:
    return PR.approx_distinct(_ledger(spark, folder))


def profile_ingested_table(spark: SparkSession, folder: str) -> DataFrame:
    return PR.profile(_ledger(spark, folder))


def sample_rows_per_table(spark: SparkSession, folder: str) -> DataFrame:
    return PR.sample_rows(_ledger(spark, folder), 0.01, SAMPLE_SEED)


# DuckDB SQL stating the same results over the raw extract, used as test oracles.
LATEST_ENTRY_VERSIONS_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, count(*) OVER (PARTITION BY entry_id) AS versions,
         row_number() OVER (PARTITION BY entry_id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC,
                            amount DESC NULLS LAST, memo COLLATE "C" DESC NULLS LAST,
                            account_id DESC, entry_type COLLATE "C" DESC, currency COLLATE "C" DESC NULLS LAST,
                            created_at DESC) AS rk
  FROM ledger_rows) WHERE rk = 1
"""

DEDUPED_EXTRACTS_SQL = """
SELECT entry_id, account_id, entry_type, amount, currency, created_at, updated_at, memo,
       min(extracted_at) AS first_extracted_at, count(*) AS copies
FROM ledger_rows GROUP BY ALL
"""

ACCOUNT_DAILY_NET_SQL = """
WITH cur AS (""" + LATEST_ENTRY_VERSIONS_SQL + """)
SELECT account_id, CAST(created_at AS DATE) AS day, upper(trim(currency, ' ')) AS currency,
       count(*) AS entries, CAST(sum(amount) AS DECIMAL(28,2)) AS net
FROM cur GROUP BY ALL
"""

KEY_RANGE_PLAN_SQL = """
WITH b AS (SELECT min(entry_id) AS lo, max(entry_id) AS hi FROM ledger_rows),
w AS (SELECT lo, CAST(ceil((hi - lo + 1) / 16.0) AS BIGINT) AS w FROM b),
p AS (SELECT CAST(i AS INTEGER) AS partition, lo + i * w AS lower, lo + (i + 1) * w AS upper FROM w, range(16) t(i))
SELECT p.partition, p.lower, p.upper,
       (SELECT count(*) FROM ledger_rows l WHERE l.entry_id >= p.lower AND l.entry_id < p.upper) AS n_rows
FROM p
"""

_SCHEDULE_SQL = """
WITH r AS (SELECT *, greatest(date_trunc('hour', extracted_at) + INTERVAL 1 HOUR,
                              TIMESTAMP '2025-01-01 01:00:00') AS first_run FROM ledger_rows),
runs AS (SELECT first_run, max({cursor}) AS m FROM r GROUP BY first_run),
marks AS (SELECT first_run, max(m) OVER (ORDER BY first_run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM runs),
j AS (SELECT r.*, marks.mark, {cursor} IS NOT NULL AND (mark IS NULL OR {cursor} > mark) AS appended
      FROM r JOIN marks USING (first_run))
"""

INCREMENTAL_BY_TIME_SQL = _SCHEDULE_SQL.format(cursor="updated_at") + """
SELECT entry_id, account_id, entry_type, amount, currency, created_at, updated_at, memo, extracted_at,
       first_run AS run_at FROM j WHERE appended
"""

INCREMENTAL_BY_KEY_SQL = _SCHEDULE_SQL.format(cursor="entry_id") + """
SELECT entry_id, account_id, entry_type, amount, currency, created_at, updated_at, memo, extracted_at,
       first_run AS run_at FROM j WHERE appended
"""

MISSED_BY_TIME_SQL = _SCHEDULE_SQL.format(cursor="updated_at") + """
SELECT entry_id, updated_at, extracted_at, first_run, mark AS mark_at_first_run,
       CASE WHEN updated_at IS NULL THEN 'null_cursor' ELSE 'at_or_below_mark' END AS reason
FROM j WHERE NOT appended
"""


WAREHOUSE_TABLE = "raw_billing.ledger"
# Currency totals over the ingested ledger, as users query the warehouse.
CURRENCY_TOTALS_SQL = f"""
SELECT currency, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM {WAREHOUSE_TABLE} GROUP BY currency
"""


def warehouse_select(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the extract as a warehouse table, then answer SQL over it."""
    W.save_table(_ledger(spark, folder), WAREHOUSE_TABLE, W.TRUNCATE)
    return spark.sql(CURRENCY_TOTALS_SQL)


def resume_incremental_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The load by time, stopped before each publication and started again; no row is lost or doubled."""
    return _load_incrementally(_ledger(spark, folder), "wh.ledger_resumed", "updated_at", stop_once=True)


def ledger_entry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that an entry has had, with the time it held."""
    return V.history(_ledger(spark, folder), "entry_id", F.coalesce("updated_at", "created_at"),
                     ["extracted_at", "amount", "memo", "account_id", "entry_type", "currency"],
                     ["account_id", "entry_type", "amount", "currency", "memo"])


ENTRY_HISTORY_SQL = """
WITH timed AS (SELECT *, coalesce(updated_at, created_at) AS valid_from FROM ledger_rows),
picked AS (SELECT * FROM timed QUALIFY row_number() OVER (
  PARTITION BY entry_id, valid_from ORDER BY extracted_at DESC NULLS LAST, amount DESC NULLS LAST,
  memo COLLATE "C" DESC NULLS LAST, account_id DESC NULLS LAST, entry_type COLLATE "C" DESC NULLS LAST,
  currency COLLATE "C" DESC NULLS LAST) = 1),
linked AS (SELECT *, row(account_id, entry_type, amount, currency, memo) AS state,
           lag(row(account_id, entry_type, amount, currency, memo)) OVER (PARTITION BY entry_id ORDER BY valid_from) AS earlier,
           row_number() OVER (PARTITION BY entry_id ORDER BY valid_from) AS n FROM picked),
changes AS (SELECT * FROM linked WHERE n = 1 OR state IS DISTINCT FROM earlier)
SELECT entry_id, account_id, entry_type, amount, currency, memo, valid_from,
       lead(valid_from) OVER (PARTITION BY entry_id ORDER BY valid_from) AS valid_to
FROM changes
"""


def sync_ledger_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a copy of the ledger without the entries that its source deleted.

    All entries are merged first, then all delete markers, then both again,
    which changes nothing.
    """
    ledger, markers = _ledger(spark, folder), read_table(spark, folder, "ledger_deletes")
    target = "wh.ledger_synced"
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"DROP TABLE IF EXISTS {target}{V.DELETED_SUFFIX}")
    for rows, deletes in ((ledger, markers.limit(0)), (ledger.limit(0), markers), (ledger, markers)):
        V.merge_with_deletes(rows, deletes, target)
    return W.read_table(spark, target)


SYNCED_ENTRIES_SQL = """
WITH latest AS (""" + LATEST_ENTRY_VERSIONS_SQL + """),
gone AS (SELECT entry_id, max(deleted_at) AS deleted_at FROM ledger_deletes GROUP BY entry_id)
SELECT latest.* EXCLUDE (versions) FROM latest LEFT JOIN gone USING (entry_id)
WHERE gone.deleted_at IS NULL OR gone.deleted_at < latest.updated_at
"""
