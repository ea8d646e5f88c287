"""Nested documents as flat tables."""

import json

from pyspark.sql import functions as F

from sluice.operators import flattening
from sluice.operators import sinks as W


def table(spark, name):
    return sorted(map(tuple, W.read_table(spark, name).collect()), key=str)


def test_values_keep_their_place_and_type(spark):
    documents = {  # made up for this test
        "1": {"_id": {"$oid": "1"}, "a": {"b": [1, None, {"c": "x"}], "n": 1}, "m": [[1, 2], [], [3]], "Z": 1, "z": True},
        "2": {"_id": {"$oid": "2"}, "a": {"n": 2.5}, "mixed": 7, "when": {"$date": "2025-01-02T03:04:05Z"}, "empty": [], "no": {}},
        "3": {"_id": {"$oid": "3"}, "a": None, "mixed": "seven", "when": {"$date": "soon"}, "a.n": 9},
    }
    docs = spark.createDataFrame([("c", key, json.dumps(body)) for key, body in documents.items()],
                                 "collection string, doc_id string, body string")
    found = {r["table_path"]: r for r in flattening.flatten_documents(docs, "t_flat").collect()}
    assert {path: (r["n_rows"], r["columns"], r["n_values"]) for path, r in found.items()} == {
        "": (3, ["Z", "_id", "a.n", "mixed", "when", "z"], 12), "a.b[]": (3, ["c", "value"], 2), "m[]": (3, [], 0),
        "m[][]": (3, ["value"], 3)}
    assert table(spark, found["a.b[]"]["target"]) == [("1", [], 0, None, 1), ("1", [], 1, None, None), ("1", [], 2, "x", None)]
    assert table(spark, found["m[][]"]["target"]) == [("1", [0], 0, 1), ("1", [0], 1, 2), ("1", [2], 0, 3)]
    main = W.read_table(spark, "t_flat.c")
    assert dict(main.dtypes) == {"_document": "string", "Z": "bigint", "_id": "string", "a.n": "double", "mixed": "string",
                                 "when": "string", "z_2": "boolean"}
    assert [r[0] for r in main.orderBy("_document").select("mixed").collect()] == [None, "7", "seven"]
    assert main.schema["z_2"].metadata["comment"] == "z"
    assert {r["target"] for r in found.values()} == {"t_flat.c", "t_flat.c__a_b", "t_flat.c__m", "t_flat.c__m_2"}


def test_no_documents_give_no_tables(spark):
    docs = spark.range(0).select(*[F.lit("").alias(name) for name in ("collection", "doc_id", "body")])
    assert flattening.flatten_documents(docs, "t_flat").count() == 0
