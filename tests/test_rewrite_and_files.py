"""Table rewrites and CSV file loads on small made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwash.operators import rewrite as RW
from panelwash.sources import csv_files as C
from panelwash.sources.tables import create_table, insert_select, snapshot_table

# Made-up rows: two parcels, a NULL day, an unparseable day and a NULL flag.
ROWS = [("1", "P1", "2015-03-05", "Y"), ("2", "P1", None, "N"), ("3", "P2", "bad", None)]
COLS = "id string, parcel string, day string, flag string"


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, COLS)


def test_update_where_keeps_type_and_position(df):
    out = RW.update_where(df, "day", F.col("day").rlike("^[0-9-]+$"), F.lit("x"))
    assert out.columns == df.columns
    assert [r["day"] for r in out.orderBy("id").collect()] == ["x", None, "bad"]


def test_update_join_keeps_row_count(spark, df):
    source = spark.createDataFrame([("P1", "a", 2), ("P1", "b", 1), ("P3", "c", 1)],
                                   "parcel string, value string, o int")
    out = RW.update_join(df, source, ["parcel"], "flag", "value", order="o",
                         predicate=F.col("flag") == "N")
    assert [r["flag"] for r in out.orderBy("id").collect()] == ["Y", "b", None]


def test_schema_changes(df):
    out = RW.add_columns(df, {"street": "string", "n": T.LongType()})
    assert out.columns[-2:] == ["street", "n"] and out.schema["n"].dataType == T.LongType()
    assert RW.change_column_type(df, "id", "int").schema["id"].dataType == T.IntegerType()
    assert RW.drop_columns(df, ["flag"]).columns == ["id", "parcel", "day"]
    with pytest.raises(ValueError):
        RW.drop_columns(df, ["nope"])
    moved = RW.reorder_columns(df, [("flag", "id"), ("day", "id")])
    assert moved.columns == ["id", "day", "flag", "parcel"]
    assert RW.rename_columns(df, ["a", "b", "c", "d"]).columns == ["a", "b", "c", "d"]


def test_delete_and_keep_by_keys(spark, df):
    ids = spark.createDataFrame([("1",), ("3",)], "id string")
    assert sorted(r["id"] for r in RW.delete_by_keys(df, ids, "id").collect()) == ["2"]
    assert sorted(r["id"] for r in RW.keep_by_keys(df, ids, "id").collect()) == ["1", "3"]


def test_preview_change_lists_changed_and_removed_rows(df):
    after = RW.update_where(df, "flag", F.col("flag") == "Y", F.lit("Yes")).where("id != '3'")
    got = {r["id"]: (r["change"], r["columns"]) for r in RW.preview_change(df, after, "id").collect()}
    assert got["1"][0] == "changed" and [(c["column"], c["old"], c["new"]) for c in got["1"][1]] == [
        ("flag", "Y", "Yes")]
    assert got["3"] == ("removed", None)
    assert "2" not in got


# Made-up CSV export: CRLF endings, a doubled quote, a blank field, a short
# record and a non-number in a numeric column.
CSV_TEXT = ('name,count,note\r\n'
            'a,1,"say ""hi"""\r\n'
            'b,,plain\r\n'
            'c,12.0,x\r\n'
            'd,4\r\n')


def _csv(tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(CSV_TEXT.encode())
    return str(path)


SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("count", T.LongType()),
                       T.StructField("note", T.StringType())])


def test_typed_csv_load_with_rejects(spark, tmp_path):
    load = C.load_csv_with_rejects(spark, _csv(tmp_path), SCHEMA)
    good = {r["name"]: (r["count"], r["note"]) for r in load.good.collect()}
    assert good == {"a": (1, 'say "hi"'), "b": (None, "plain")}
    assert sorted(r["record"] for r in load.bad.collect()) == ["c,12.0,x", "d,4"]


def test_typed_csv_load_fails_fast(spark, tmp_path):
    with pytest.raises(Exception):
        C.load_csv_typed(spark, _csv(tmp_path), SCHEMA).collect()


def test_staging_csv_load_keeps_going(spark, tmp_path):
    rows = {r["name"]: r for r in C.load_csv_staging(spark, _csv(tmp_path),
                                                      ["name", "count", "note"]).collect()}
    assert rows["c"]["count"] == "12.0" and not rows["c"]["malformed"]
    assert rows["d"]["note"] is None and rows["d"]["malformed"]
    assert rows["b"]["count"] == "" or rows["b"]["count"] is None


def test_load_with_transforms(spark, tmp_path):
    out = C.load_with_transforms(spark, _csv(tmp_path), ["name", "count", "note"],
                                 {"note": F.upper("note")})
    assert {r["name"]: r["note"] for r in out.collect()}["b"] == "PLAIN"


def test_catalog_table_insert_and_snapshot(spark):
    create_table(spark, "coverage_demo", SCHEMA, database="panel_demo")
    create_table(spark, "coverage_demo", SCHEMA, database="panel_demo")
    rows = spark.createDataFrame([("x", 3, "n")], "a string, b int, c string")
    insert_select(rows, "panel_demo.coverage_demo")
    stored = spark.table("panel_demo.coverage_demo").collect()
    assert [tuple(r) for r in stored] == [("x", 3, "n")]
    snap = snapshot_table(rows, "demo_snapshot", SCHEMA)
    again = snapshot_table(rows, "demo_snapshot", SCHEMA)
    assert snap.schema == SCHEMA and again.count() == 1
