"""CSV loads from line tables against a character-by-character reference reader."""

from __future__ import annotations

import collections
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import source_dir
from csv_reference import file_records, split_fields
from panelwash.plans import ingest as I
from panelwash.plans import sales as S
from panelwash.sources import upload_lines as U
from panelwash.sources.schemas import CASE_EXPORT_SCHEMA, DOSE_EXPORT_SCHEMA, SALES_STAGING_COLUMNS
from panelwash.sources.tables import read_table


def _reference(lines_rows, kind):
    by_file = collections.defaultdict(list)
    for r in lines_rows:
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    out = {}
    for name, lines in by_file.items():
        if name.startswith(kind + "_"):
            for start, record in file_records(lines):
                out[(name, start)] = split_fields(record)
    return out


def _typed_reference(value, quoted_raw, dtype):
    """The typed value of one field, or the string 'BAD'."""
    import re
    if value == "" or (not quoted_raw and value == "\\N"):
        return None
    name = dtype.simpleString()
    if name == "bigint":
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return "BAD"
        n = int(value)
        return n if -2**63 <= n < 2**63 else "BAD"
    if name == "double":
        return float(value) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value) else "BAD"
    if name == "timestamp_ntz":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?", value):
            return "BAD"
        try:
            return datetime.strptime(value[:10], "%Y-%m-%d")
        except ValueError:
            return "BAD"
    return value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark):
    return read_table(spark, source_dir(request.param), "upload_lines")


def test_sales_staging_matches_reference(lines):
    want = {}
    for key, fields in _reference(lines.collect(), "sales").items():
        values = [None if (not q and v == "\\N") else v for v, q in fields][:19]
        values += [None] * (19 - len(values))
        want[key] = (tuple(values), len(fields) != 19)
    got = {(r["file_name"], r["line_no"]): (tuple(r[c] for c in SALES_STAGING_COLUMNS), r["malformed"])
           for r in U.load_sales_lines(lines).collect()}
    assert got == want


@pytest.mark.parametrize("kind", ["cases", "doses"])
def test_typed_load_matches_reference(lines, tmp_path, kind):
    schema = CASE_EXPORT_SCHEMA if kind == "cases" else DOSE_EXPORT_SCHEMA
    check = U.check_case_lines if kind == "cases" else U.check_dose_lines
    want_good, want_bad = {}, set()
    for key, fields in _reference(lines.collect(), kind).items():
        typed = [_typed_reference(v, q, f.dataType) for (v, q), f in zip(fields, schema.fields)]
        if len(fields) != len(schema.fields) or "BAD" in typed:
            want_bad.add(key)
        else:
            want_good[key] = tuple(typed)
    load = U.store_checked(check(lines), str(tmp_path / kind), schema)
    names = [f.name for f in schema.fields]
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in names) for r in load.good.collect()}
    assert got == want_good
    assert {(r["file_name"], r["line_no"]) for r in load.bad.collect()} == want_bad


def test_null_token_staging_matches_reference(lines):
    want = {}
    for key, fields in _reference(lines.collect(), "sales").items():
        values = [None if (not q and v == "\\N") or v.lower() in ("", "null") else v
                  for v, q in fields][:19]
        values += [None] * (19 - len(values))
        want[key] = tuple(values)
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in SALES_STAGING_COLUMNS)
           for r in U.load_sales_lines(lines, null_words=True).collect()}
    assert got == want


def test_reject_report_matches_reference(spark, lines):
    rows = {r["file_name"]: r for r in I.csv_reject_report(lines).collect()}
    assert set(rows) == {r[0] for r in lines.select("file_name").distinct().collect()}
    all_lines = lines.collect()
    for kind, schema in (("cases", CASE_EXPORT_SCHEMA), ("doses", DOSE_EXPORT_SCHEMA),
                         ("sales", None)):
        per_file = collections.Counter()
        loaded = collections.Counter()
        for (name, _), fields in _reference(all_lines, kind).items():
            per_file[name] += 1
            if schema is None:
                ok = len(fields) == 19
            else:
                typed = [_typed_reference(v, q, f.dataType) for (v, q), f in zip(fields, schema.fields)]
                ok = len(fields) == len(schema.fields) and "BAD" not in typed
            loaded[name] += ok
        for name, n in per_file.items():
            r = rows[name]
            assert (r["kind"], r["records"], r["loaded"], r["rejected"]) == (
                kind, n, loaded[name], n - loaded[name])


# Made-up upload: a quoted line break, doubled quotes, \N, a blank line, a
# comment line, a short record, an extra field and LF endings in one file.
EDGE_LINES = [
    ("sales_x.csv", 1, ",".join(SALES_STAGING_COLUMNS) + "\r\n"),
    ("sales_x.csv", 2, '1,P1,LAND,"1 A ST, TOWN","March 5, 2015",100,L1,N,"SMITH, ANN\r\n'),
    ("sales_x.csv", 3, 'C/O BOB",\\N,,,,,,,,,\r\n'),
    ("sales_x.csv", 4, "\r\n"),
    ("sales_x.csv", 5, "#### export truncated ####\r\n"),
    ("sales_x.csv", 6, '2,P2,LAND,"THE ""OAKS""",,,,\n'),
    ("sales_x.csv", 7, "3,P3,LAND,,,,,,,,,,,,,,,,,EXTRA\n"),
]


def test_edge_records(spark):
    df = spark.createDataFrame(EDGE_LINES, "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in U.load_sales_lines(df).collect()}
    assert sorted(rows) == [2, 5, 6, 7]
    assert rows[2]["OwnerName"] == "SMITH, ANN\r\nC/O BOB"
    assert rows[2]["OwnerAddress"] is None and rows[2]["Acreage"] == ""
    assert rows[2]["malformed"] is False
    assert rows[5]["UniqueID"] == "#### export truncated ####" and rows[5]["malformed"]
    assert rows[6]["PropertyAddress"] == 'THE "OAKS"' and rows[6]["malformed"]
    assert rows[6]["HalfBath"] is None
    assert rows[7]["HalfBath"] == "" and rows[7]["malformed"]


def test_records_spanning_block_boundaries(spark):
    # One made-up file whose quoted fields span several lines across tiny blocks.
    text_lines = ["h1,h2\n", '"a\n', "b\n", 'c",1\n', "d,2\n", '"e\n', '",3\n']
    df = spark.createDataFrame([("f_1.csv", i + 1, t) for i, t in enumerate(text_lines)],
                               "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r["record"] for r in U.assemble_records(df, block_lines=2).collect()
           if not r["is_header"]}
    assert got == {2: '"a\nb\nc",1', 5: "d,2", 6: '"e\n",3'}


def test_incremental_load_is_exactly_once(spark, tmp_path):
    lines = read_table(spark, source_dir("sf0.1"), "upload_lines")
    expected = U.check_case_lines(lines).where(F.col("status") == U.LOADED).count()
    loader = I.case_file_loader(str(tmp_path / "ledger"), files_per_batch=1)
    assert loader.run(lines, max_batches=1) == 1
    # A batch written without its ledger entry, as a stopped job leaves it.
    orphan = U.check_case_lines(lines.where(F.col("file_name") == "cases_000_00001.csv"))
    orphan.write.partitionBy("status").parquet(str(tmp_path / "ledger" / "data" / "batch=stopped"))
    assert loader.run(lines) >= 1
    assert loader.run(lines) == 0
    table = loader.table(spark)
    assert table.count() == expected
    assert table.select("file_name", "line_no").distinct().count() == expected
    quarantined = loader.quarantine(spark)
    assert quarantined.count() == quarantined.select("file_name", "line_no").distinct().count()


def test_upsert_replaces_and_inserts_by_unique_id(spark):
    from panelwash.plans import sales as S
    folder = source_dir("sf0.01")
    staging = read_table(spark, folder, "sales_staging")
    lines = read_table(spark, folder, "upload_lines")
    merged = I.upsert_clean_sales(staging, lines)
    started = S.clean_sales_deduplicated(staging)
    new = I.new_sales_records(lines).select("UniqueID").distinct()
    assert merged.count() == merged.select("UniqueID").distinct().count()
    # Every id is either a new record or an untouched started row, and no id is lost.
    untouched = started.join(new, "UniqueID", "left_anti")
    assert untouched.exceptAll(merged).count() == 0
    ids = merged.select("UniqueID")
    assert ids.join(started.select("UniqueID").union(new), "UniqueID", "left_anti").count() == 0
    assert started.select("UniqueID").union(new).distinct().count() == ids.count()
    again = I.upsert_clean_sales(staging, lines)
    assert sorted(merged.collect()) == sorted(again.collect())


def test_correction_report_leads_from_the_earlier_table_to_the_later(spark):
    folder = source_dir("sf0.001")
    before = S.clean_sales_deduplicated(read_table(spark, folder, "sales_staging"))
    old = {r["UniqueID"]: {k: None if v is None else str(v) for k, v in r.asDict().items()} for r in before.collect()}
    new = {r["UniqueID"]: {k: None if v is None else str(v) for k, v in r.asDict().items()}
           for r in I.run_upsert_clean_sales(spark, folder).collect()}
    report = I.run_sales_correction_report(spark, folder).collect()
    assert report and len({(r["UniqueID"], r["column_name"]) for r in report}) == len(report)
    for r in report:
        assert old[r["UniqueID"]][r["column_name"]] == r["old_value"] != r["new_value"]
        old[r["UniqueID"]][r["column_name"]] = r["new_value"]
    assert old == {name: new[name] for name in old}
