import pytest
from pyspark.sql import functions as F

from sluice.operators import discovery as D


@pytest.mark.parametrize(
    "name,fmt",
    [
        ("a.csv", "csv"), ("A.CSV", "csv"), ("a.csv.gz", "csv"), ("a.csv.part-0001", "csv"), ("a.csv_part1", "csv"),
        ("a.json.csv", "csv"), ("a.snappy.parquet", "parquet"), ("a.parquet.snappy", "parquet"),
        ("a.json.gz.part1", "json"), ("a.xls", "xls"), ("a.xlsx", "xlsx"), ("_SUCCESS", None), ("a.jsonl", None),
        ("a.tsv", None), ("a.orc", None), ("a.csv.bz2", None), ("a.csv.crc", None), ("B.JSON", "json"),
    ],
)
def test_classify_file_names(spark, name, fmt):
    listing = spark.createDataFrame([(f"landing/t/{name}",)], "path string")
    assert D.classify_files(listing).first()["format"] == fmt


def _listing(spark, paths):
    return spark.createDataFrame([(p, 1) for p in paths], "path string, size_bytes bigint")


def test_vote_ties_markers_and_partitions(spark):
    paths = [
        "landing/two_json/a.json", "landing/two_json/b.json", "landing/two_json/c.csv",
        "landing/tie/a.json", "landing/tie/b.csv",
        "landing/pdf/a.csv", "landing/pdf/b.pdf", "landing/pdf/c.pdf",
        "landing/marker/a.parquet", "landing/marker/_SUCCESS",
        "landing/parts/k=1/a.parquet", "landing/parts/k=2/b.parquet", "landing/parts/other/c.csv",
        "landing/only_markers/_SUCCESS", "landing/placeholder/",
        "landing/root_file.csv", "landing/two_json/a.json",
    ]
    got = {r["table_name"]: (r["format"], r["votes"], r["files_ignored"])
           for r in D.infer_folder_format(_listing(spark, paths)).collect()}
    assert got == {
        "two_json": ("json", 2, 1), "tie": ("csv", 1, 1), "pdf": (None, 2, 1), "marker": ("parquet", 1, 0),
        "parts": ("parquet", 2, 0), "only_markers": (None, 0, 0), "placeholder": (None, 0, 0),
    }
    ignored = {r["path"]: r["reason"] for r in D.ignored_files(_listing(spark, paths)).collect()}
    assert ignored["landing/root_file.csv"] == "root_file"
    assert ignored["landing/parts/other/c.csv"] == "nested_folder"
    assert ignored["landing/marker/_SUCCESS"] == "marker"
    assert ignored["landing/placeholder/"] == "placeholder"
    assert ignored["landing/two_json/c.csv"] == "minority_format"
    assert ignored["landing/pdf/b.pdf"] == "unsupported_format"
    assert "landing/two_json/a.json" not in ignored


def test_sanitize_and_collisions(spark):
    # Folder names made up for the test, with dashes, spaces and accents.
    listing = _listing(spark, ["landing/Billing-2021/a.csv", "landing/billing_2021/b.csv",
                               "landing/pedidos_ação/c.csv"])
    got = {r["table_name"]: (r["target_name"], r["collision"])
           for r in D.sanitize_target_names(D.discover_folders(listing)).collect()}
    assert got == {"Billing-2021": ("Billing_2021", True), "billing_2021": ("billing_2021", True),
                   "pedidos_ação": ("pedidos_a__o", False)}


def test_filter_catalog_database_falls_back_to_all(spark):
    catalog = spark.createDataFrame(
        [(1, "Shop", "public", "a", "BASE TABLE"), (1, "hr", "public", "b", "BASE TABLE")],
        "source_id bigint, database_name string, table_schema string, table_name string, table_type string")
    steps = spark.createDataFrame([(10, 1, "shop"), (11, 1, "missing"), (12, 1, None)],
                                  "step_id bigint, source_id bigint, source_database string")
    got = sorted((r["step_id"], r["table_name"]) for r in D.filter_catalog_database(steps, catalog).collect())
    assert got == [(10, "a"), (11, "a"), (11, "b"), (12, "a"), (12, "b")]


def test_fk_load_order_levels_and_cycles(spark, tmp_path):
    tables = spark.createDataFrame(
        [(1, "db", "public", n) for n in ["a", "b", "c", "x", "y", "z"]],
        "source_id bigint, table_catalog string, table_schema string, table_name string")
    fks = [("b", "a"), ("c", "b"), ("c", "a"), ("x", "y"), ("y", "x"), ("z", "x"), ("a", "a"), ("a", "nope")]
    cons = spark.createDataFrame(
        [(1, "db", "public", s, f"fk{i}", "FOREIGN KEY", r) for i, (s, r) in enumerate(fks)],
        "source_id bigint, table_catalog string, table_schema string, table_name string, constraint_name string, "
        "constraint_type string, referenced_table string")
    got = {r["table_name"]: r["load_level"] for r in D.fk_load_order(tables, cons).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "x": None, "y": None, "z": None}
