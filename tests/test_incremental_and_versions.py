import datetime as dt
import os
from decimal import Decimal
from urllib.parse import unquote

from pyspark.sql import functions as F

from sluice.operators import incremental as I
from sluice.operators import sinks as W

T0 = dt.datetime(2025, 1, 1, 0, 0)
SCHEMA = ("entry_id bigint, account_id bigint, entry_type string, amount decimal(18,2), currency string, "
          "created_at timestamp_ntz, updated_at timestamp_ntz, memo string, extracted_at timestamp_ntz")


def _h(hours, minutes=0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


def _ledger(spark):
    # Made-up extract rows: late arrivals, a null cursor, exact repeats, an hour-cut cursor and ties.
    rows = [
        (1, 7, "credit", Decimal("1.00"), "USD", _h(0, 5), _h(0, 5), None, _h(0, 30)),
        (2, 7, "debit", Decimal("2.00"), "usd", _h(0, 10), _h(0, 20), None, _h(1, 10)),
        (2, 7, "debit", Decimal("2.00"), "usd", _h(0, 10), _h(0, 20), None, _h(1, 10)),
        (3, 8, "fee", None, None, _h(0, 40), None, "memo", _h(1, 15)),
        (4, 8, "refund", Decimal("3.00"), "EUR", _h(1, 0), _h(1, 0), None, _h(1, 5)),
        (1, 7, "credit", Decimal("1.50"), "USD", _h(0, 5), _h(2, 0), "late", _h(5, 0)),
        (5, 9, "Credit ", Decimal("9.99"), "EUR", _h(0, 1), _h(0, 2), None, _h(4, 0)),
        (6, 9, "credit", Decimal("0.10"), "EUR", _h(3, 0), _h(3, 0), None, _h(3, 0)),
        (6, 9, "credit", Decimal("0.20"), "EUR", _h(3, 0), _h(3, 0), None, _h(3, 0)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_replay_equals_running_every_hour(spark):
    ledger = _ledger(spark)
    start = dt.datetime(2025, 1, 1, 1, 0)
    target = "t_incr.live"
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ledger.schema.fields)
    I.create_incremental_target(spark, target, ddl)
    end = I.schedule_end(ledger)
    run = start
    while run <= end:
        I.append_above_mark(ledger, target, "updated_at", run, F.col("extracted_at") < F.lit(run))
        run += dt.timedelta(hours=1)
    live = W.read_table(spark, target).drop("run")
    replay = I.appended_rows(ledger, "updated_at", start)
    assert live.exceptAll(replay.select(*live.columns)).count() == 0
    assert replay.select(*live.columns).exceptAll(live).count() == 0
    missed = I.missed_rows(ledger, "updated_at", start)
    assert replay.count() + missed.count() == ledger.count()
    assert {r["reason"] for r in missed.collect()} == {"null_cursor", "at_or_below_mark"}


def test_stopped_run_publishes_nothing_and_restart_matches(spark):
    ledger = _ledger(spark)
    target = "t_incr.stop"
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ledger.schema.fields)
    I.create_incremental_target(spark, target, ddl)
    run = dt.datetime(2025, 1, 1, 2, 0)
    try:
        I.append_above_mark(ledger, target, "updated_at", run, F.col("extracted_at") < F.lit(run),
                            fail_before_publish=True)
    except InterruptedError:
        pass
    assert W.read_table(spark, target).count() == 0
    n = I.append_above_mark(ledger, target, "updated_at", run, F.col("extracted_at") < F.lit(run))
    assert n == W.read_table(spark, target).count() == 4
    assert I.append_above_mark(ledger, target, "updated_at", run, F.col("extracted_at") < F.lit(run)) == 0


def _files(spark, name):
    return {f: os.path.getmtime(unquote(f).removeprefix("file://")) for f in spark.table(name).inputFiles()}
