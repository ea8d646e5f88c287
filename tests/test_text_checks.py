import csv
import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators import query_cache as Q
from sluice.operators import validation as V

# Made-up CSV lines: quoted commas, doubled quotes, padded values, short and long rows.
LINES = ['id,name,email,city', '1,"a,b",x@y,Oslo', '2,', '3,x,extra,more,fields', '4',
         ' "x, y",z', '5,"say ""hi""",q,r', '"unclosed, quote', '6,,,']


def _lines_df(spark, lines, folder="crm_contacts", name="a.csv"):
    return spark.createDataFrame([(f"landing/{folder}/{name}", i + 1, l) for i, l in enumerate(lines)],
                                 "path string, line_no bigint, line string")


def test_csv_field_counts_follow_rfc4180(spark):
    expected_counts = [len(next(csv.reader([l]))) for l in LINES]
    freq = pd.Series(expected_counts).value_counts()
    expected = int(min(freq[freq == freq.max()].index))
    got = {r["line_no"]: r["n_fields"] for r in V.csv_ragged_rows(_lines_df(spark, LINES), ("crm_contacts",)).collect()}
    want = {i + 1: c for i, c in enumerate(expected_counts) if c != expected}
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,"', max_size=5), min_size=1, max_size=5), min_size=1, max_size=6))
def test_csv_field_count_matches_python_csv_on_written_rows(spark, rows):
    import io

    lines = []
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(r)
        lines.append(buf.getvalue())
    counts = [len(next(csv.reader([l]))) if l else 0 for l in lines]
    df = _lines_df(spark, lines)
    got = V.csv_files(df, ("crm_contacts",)).select(
        "line_no", V.csv_field_count(V.F.col("line")).alias("n"), "line").collect()
    for r in got:
        assert r["n"] == counts[r["line_no"] - 1], r["line"]


def test_csv_header_detection(spark):
    df = _lines_df(spark, ["id,name", "1,a"], name="h.csv").unionByName(
        _lines_df(spark, [" -12 ,x", "1,a"], name="n.csv")).unionByName(
        _lines_df(spark, ['"007",x'], name="q.csv"))
    got = {r["path"] for r in V.csv_header_rows(df, ("crm_contacts",)).collect()}
    assert got == {"landing/crm_contacts/h.csv"}


def test_json_kinds_walk_nested_paths(spark):
    lines = ['{"a": 1, "u": {"id": 2}, "items": [1, "x"]}', '{"a": "t", "u": {"id": 2.5}}', '{bad', '']
    df = _lines_df(spark, lines, folder="clickstream", name="c.json")
    got = {r["field"]: (r["kinds"], r["n_values"]) for r in V.json_type_conflicts(df, ("clickstream",)).collect()}
    assert got == {"a": (["integer", "string"], 2), "u.id": (["float", "integer"], 2),
                   "items[]": (["integer", "string"], 2)}


def test_cache_decisions_match_sequential_replay(spark):
    t0 = dt.datetime(2025, 1, 1)
    # Made-up submissions of two texts, with refreshes and a null refresh flag.
    subs = [(1, 0, "q1", False), (2, 5, "q1", None), (3, 23, "q1", False), (4, 25, "q1", False),
            (5, 30, "q1", True), (6, 31, "q1", False), (7, 60, "q1", False), (8, 1, "Q1", False),
            (9, 1, "q1", False)]
    log = spark.createDataFrame([(q, t0 + dt.timedelta(hours=h), s, r) for q, h, s, r in subs],
                                "query_id bigint, submitted_at timestamp_ntz, sql_text string, refresh boolean")
    got = {r["query_id"]: (r["served"], r["materialized_at"]) for r in Q.replay_decisions(log).collect()}
    last, want = {}, {}
    for q, h, s, r in sorted(subs, key=lambda x: (x[1], x[0])):
        at = t0 + dt.timedelta(hours=h)
        if r is not True and s in last and at - last[s] < dt.timedelta(hours=24):
            want[q] = ("reused", last[s])
        else:
            last[s] = at
            want[q] = ("new", at)
    assert got == want
