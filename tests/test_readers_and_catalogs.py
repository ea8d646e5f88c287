"""Readers, sinks and catalog jobs against rows written out here."""

import datetime as dt
import gzip
import io
import uuid
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.operators import discovery as D
from sluice.operators import ingest as I
from sluice.operators import profiling as PR
from sluice.operators import query_cache as Q
from sluice.operators import sinks as W
from sluice.operators import validation as V
from sluice.sources import files as S

TYPED = [(1, Decimal("1.25"), dt.datetime(2025, 1, 1, 2, 3, 4, 567891), {"a": [1, None]}), (None, None, None, None)]
TYPES = "id bigint, amount decimal(18,2), at timestamp_ntz, nested struct<a:array<int>>"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def most_tasks_of_a_stage(spark, work):
    """How many tasks the largest stage had that ``work`` ran."""
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return max(tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup(group)
               for stage in tracker.getJobInfo(job).stageIds)


def test_schemas_of_many_small_xml_files_are_inferred_in_parallel(spark, tmp_path):
    for n in range(64):
        write(tmp_path / "stock" / f"{n}.xml", f'<all><!-- <stock> --><stock id="{n}"><qty>{n}{".5" * (n == 9)}</qty></stock></all>')
    write(tmp_path / "stock" / "bad.xml", "<stock><qty>1</stock>")  # malformed on purpose
    found = []
    assert most_tasks_of_a_stage(spark, lambda: found.append(S.read_xml(spark, str(tmp_path / "stock"), "stock"))) > 1
    assert found[0].schema.simpleString() == "struct<_corrupt_record:string,_id:bigint,qty:double>"
    assert found[0].count() == 65


def test_schemas_of_many_small_json_files_need_no_task_for_each_file(spark, tmp_path):
    for n in range(64):
        write(tmp_path / "clicks" / f"{n}.json", f'{{"id": {n}, "size": {n}{".5" * (n == 9)}, "none": null}}\n')
    write(tmp_path / "clicks" / "bad.json", '{"id": \n')  # malformed on purpose
    found = []
    assert most_tasks_of_a_stage(spark, lambda: found.append(S.read_json(spark, str(tmp_path / "clicks")))) < 64
    assert found[0].schema.simpleString() == "struct<_corrupt_record:string,id:bigint,none:string,size:double>"
    assert found[0].count() == 65


def test_parquet_and_avro_keep_types_and_leave_other_files_out(spark, tmp_path):
    typed = spark.createDataFrame(TYPED, TYPES)
    typed.write.parquet(str(tmp_path / "p"))
    write(tmp_path / "p" / "notes.txt", "not data")
    W.write_avro(typed, str(tmp_path / "a"), record_namespace="shop.orders")
    write(tmp_path / "a" / "notes.txt", "not data")
    for df in (S.read_parquet(spark, str(tmp_path / "p")), S.read_avro(spark, str(tmp_path / "a"))):
        assert df.schema.simpleString() == typed.schema.simpleString() and rows(df) == rows(typed)

    header = next((tmp_path / "a").glob("*.avro")).read_bytes()[:2000]
    assert b"deflate" in header and b'"namespace":"shop.orders"' in header
    assert W.load_avro_into_table(spark, str(tmp_path / "a"), "t_read.avro") == 2
    assert rows(W.read_table(spark, "t_read.avro")) == rows(typed)


def test_json_lines_give_one_nested_schema(spark, tmp_path):
    write(tmp_path / "t" / "a.json", '{"n": 1, "u": {"id": 5}}\n{"n": 2.5, "tags": [1]}\n')
    write(tmp_path / "t" / "B.JSON.gz", gzip.compress(b'{"n": "n/a"}\n{"n": \n'))  # the last line is broken on purpose
    write(tmp_path / "t" / "c.csv", "1,2\n")
    df = S.read_json(spark, str(tmp_path / "t"))
    assert df.schema.simpleString() == "struct<_corrupt_record:string,n:string,tags:array<bigint>,u:struct<id:bigint>>"
    assert rows(df) == rows(spark.createDataFrame([
        (None, "1", None, (5,)), (None, "2.5", [1], None), (None, "n/a", None, None), ('{"n": ', None, None, None)], df.schema))


def test_csv_and_text_keep_every_line(spark, tmp_path):
    write(tmp_path / "t" / "a.csv", 'id,name\n1," a, ""b"" "\n2\n3,x,y,z\n')
    assert rows(S.read_csv(spark, str(tmp_path / "t"), "_c0 string, _c1 string")) == rows(spark.createDataFrame(
        [("id", "name"), ("1", ' a, "b" '), ("2", None), ("3", "x")], "_c0 string, _c1 string"))
    write(tmp_path / "n" / "a.txt", "one\n\n two \n")
    write(tmp_path / "n" / "b.txt.gz", gzip.compress("drei\n".encode()))
    assert rows(S.read_text(spark, str(tmp_path / "n"))) == [(" two ",), ("",), ("drei",), ("one",)]


def test_xml_rows_and_unreadable_records(spark, tmp_path):
    # The second item and the second JSON line are broken on purpose; one quantity is no number.
    write(tmp_path / "item" / "a.xml", '<all><item id="7"><qty>3</qty><bin>1</bin><bin>2</bin></item>\n'
                                       "<item><qty>1</qyt></item>\n<item><qty>many</qty></item></all>")
    write(tmp_path / "log" / "a.json", '{"a": 1}\n{"a": \n')
    schema = spark.createDataFrame([], "_id string, qty bigint, bin array<bigint>, _corrupt_record string").schema
    found = rows(S.read_xml(spark, str(tmp_path / "item"), "item", schema).select("_id", "qty", "bin"))
    assert found == rows(spark.createDataFrame([("7", 3, [1, 2]), (None, None, None), (None, None, None)],
                                               "_id string, qty bigint, bin array<bigint>"))
    corrupt = rows(V.corrupt_records(spark, {"log": str(tmp_path / "log")}, {"item": str(tmp_path / "item")}))
    assert [(table, text.strip()) for table, text in corrupt] == [("item", "<item><qty>1</qyt></item>"), ("log", '{"a":')]


def test_compressed_and_split_files_of_a_zone(spark, tmp_path):
    write(tmp_path / "whole" / "a.txt.gz", gzip.compress(b"x\ny\n"))
    write(tmp_path / "whole" / "b.txt.part-0001", "z\n")
    write(tmp_path / "cut" / "a.json.gz.part1", gzip.compress(b'{"a": 1}\n')[:9])
    write(tmp_path / "odd" / "a.pdf", "no table")
    W.save_table(spark.range(2), "t_zone.cut")
    report = {r.table_name: (r.status, r.rows_written, r.format) for r in I.ingest_landing_zone(spark, str(tmp_path), "t_zone").collect()}
    assert report == {"whole": ("loaded", 3, "txt"), "cut": ("failed", None, "json"), "odd": ("skipped", None, None)}
    assert rows(W.read_table(spark, "t_zone.whole")) == [("x",), ("y",), ("z",)]
    assert rows(W.read_table(spark, "t_zone.cut")) == [(0,), (1,)] and not spark.catalog.tableExists("t_zone.odd")
    listing = spark.createDataFrame([("landing/a/x.csv",), ("landing/b/x.pdf",)], "path string")
    assert rows(D.filter_supported_folders(D.infer_folder_format(listing))) == [("a", "csv", "selected"), ("b", None, "skipped")]


def workbook(sheet_rows, shared):
    """A made-up workbook whose second sheet must not be read."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    links = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{links}"><sheets><sheet name="a" r:id="r1"/>'
                                      '<sheet name="b" r:id="r2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r2" Target="worksheets/two.xml"/><Relationship Id="r1" Target="worksheets/one.xml"/></Relationships>')
        z.writestr("xl/worksheets/one.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_rows}</sheetData></worksheet>')
        z.writestr("xl/worksheets/two.xml", f'<worksheet xmlns="{main}"><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><r><t>{t}</t></r></si>" for t in shared) + "</sst>")
    return content.getvalue()


def test_catalogs_of_both_kinds(spark):
    key = "source_id bigint, table_catalog string, table_schema string, table_name string"
    tables = spark.createDataFrame([
        (1, "shop", "public", "lines", "postgresql", "BASE TABLE", None), (1, "shop", "public", "v", "postgresql", "VIEW", None),
        (1, "shop", "audit", "x", "postgresql", "BASE TABLE", None), (2, "def", "crm", "a-b", "mysql", "BASE TABLE", 5),
        (2, "def", "mysql", "user", "mysql", "BASE TABLE", 9)],
        key + ", source_kind string, table_type string, table_rows bigint")
    columns = spark.createDataFrame([(1, "shop", "public", "lines", name, n) for name, n in (("part", 2), ("Id", 1), ("id", 10))],
                                    key + ", column_name string, ordinal_position int")
    constraints = spark.createDataFrame([(1, "shop", "public", "lines", "pk", "PRIMARY KEY"), (1, "shop", "public", "lines", "u", "UNIQUE")],
                                        key + ", constraint_name string, constraint_type string")
    keys = spark.createDataFrame([(1, "shop", "public", "lines", *k) for k in (("pk", "part", 1), ("pk", "id", 2), ("u", "Id", 1))],
                                 key + ", constraint_name string, column_name string, ordinal_position int")
    assert rows(D.discover_postgres_tables(tables)) == [(1, "shop", "public", "lines", "BASE TABLE"), (1, "shop", "public", "v", "VIEW")]
    assert rows(D.discover_primary_keys(tables, constraints, keys)) == [(1, "shop", "lines", "id,part"), (1, "shop", "v", "")]
    assert rows(D.discover_columns(tables, columns)) == [(1, "shop", "lines", "Id,part,id"), (1, "shop", "v", "")]
    assert rows(D.discover_mysql_tables(tables)) == [(2, "crm", "", "a-b", "BASE TABLE", "", "", 5)]


def test_sql_over_loaded_tables_and_stored_results(spark):
    W.save_table(spark.createDataFrame([("EUR", 1), ("EUR", 2), ("USD", 5)], "currency string, amount int"), "t_sql.ledger")
    text = "SELECT currency, sum(amount) AS total FROM t_sql.ledger GROUP BY currency"
    assert rows(spark.sql(text)) == [("EUR", 3), ("USD", 5)]
    namespace = f"t_results_{uuid.uuid4().hex[:8]}"
    noon = dt.datetime(2025, 1, 1, 12)
    stored = Q.materialize(spark, text, now=noon, namespace=namespace)
    assert rows(W.read_table(spark, stored)) == [("EUR", 3), ("USD", 5)]
    assert W.table_properties(spark, stored)[Q.EXPIRES_PROPERTY] == "2025-01-02T12:00:00"
    with pytest.raises(Exception):
        Q.materialize(spark, "SELECT * FROM t_sql.absent", now=noon, namespace=namespace)


def test_a_sample_is_the_same_however_files_are_split(spark, tmp_path):
    spark.range(20_000).selectExpr("id % 3 AS n").repartition(3).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    first = PR.sample_rows(table, 0.1, 5).groupBy("n").count()
    found = rows(first)
    assert abs(sum(n for _, n in found) - 2000) < 4 * 42.5 and len(found) == 3
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert rows(PR.sample_rows(spark.read.parquet(str(tmp_path / "t")), 0.1, 5).groupBy("n").count()) == found
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
