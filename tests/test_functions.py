"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

from datetime import date, datetime

from panelwash.functions import (
    address_key,
    digits_to_int,
    equals_ignore_case,
    like_ignore_case,
    money_to_bigint,
    month_name_date,
    not_in_ignore_case,
    null_tokens,
    percent,
    recode,
    rounded_percent,
    unsigned_decimal_to_double,
    whole_days_between,
)


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_rounded_percent_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(201, 20000), (1, 3), (-5, 3), (2, 3), (None, 4), (4, 0), (4, None), (1, 8)],
        "a bigint, b bigint")
    got = [r[0] for r in df.select(rounded_percent("a", "b", 2)).collect()]
    # 201/20000*100 = 1.005 exactly, which a double would round down to 1.0.
    assert got == [1.01, 33.33, -166.67, 66.67, None, None, None, 12.5]


def test_rounded_percent_four_places(spark):
    df = spark.createDataFrame([(1, 3), (12345, 1000000)], "a bigint, b bigint")
    assert [r[0] for r in df.select(rounded_percent("a", "b", 4)).collect()] == [33.3333, 1.2345]


def test_percent_never_raises_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [None, 25.0, None]


def test_month_name_dates(spark):
    values = ["March 5, 2015", "march 05, 2015", "MARCH 5, 2015", "February 30, 2015",
              "Mar 5 2015", "March 5 2015", "2015-03-05", " March 5, 2015", "March 5, 2015 ",
              "March  5, 2015", "February 29, 2016", "March 5, 02015", "", None]
    got = [r[0] for r in _one_col(spark, values).select(month_name_date("v")).collect()]
    d = date(2015, 3, 5)
    assert got == [d, d, d, None, None, None, None, None, None, None, date(2016, 2, 29), None,
                   None, None]


def test_null_tokens_fold_case_but_never_trim(spark):
    values = ["", "null", "NULL", "Null", " null", "null ", " ", "x", None]
    got = [r[0] for r in _one_col(spark, values).select(null_tokens("v")).collect()]
    assert got == [None, None, None, None, " null", "null ", " ", "x", None]


def test_recode_ignores_case_only(spark):
    values = ["Y", "y", "N", "n", "Yes", "No", " Y", "", None]
    got = [r[0] for r in _one_col(spark, values).select(
        recode("v", {"Y": "Yes", "N": "No"})).collect()]
    assert got == ["Yes", "Yes", "No", "No", "Yes", "No", " Y", "", None]


def test_case_insensitive_predicates(spark):
    df = _one_col(spark, ["Norvassa", "NORVASSA Islands", "north america", "World", None])
    assert [r[0] for r in df.select(like_ignore_case("v", "%norvassa%")).collect()] == [
        True, True, False, False, None]
    assert [r[0] for r in df.select(equals_ignore_case("v", "North America")).collect()] == [
        False, False, True, False, None]
    assert [r[0] for r in df.select(not_in_ignore_case("v", ["world", "NORVASSA"])).collect()] == [
        False, True, True, False, None]


def test_address_key(spark):
    values = ["12  main st, elmton ", "12 MAIN ST, ELMTON", " 12 Main  St,  Elmton", "été", None]
    got = [r[0] for r in _one_col(spark, values).select(address_key("v")).collect()]
    assert got == ["12 MAIN ST, ELMTON", "12 MAIN ST, ELMTON", "12 MAIN ST, ELMTON", "éTé", None]


def test_text_numbers(spark):
    values = ["$1,200,000", "120,000", "25000", "", " 3", "3.0", "-5", "99999999999999999999", None]
    df = _one_col(spark, values)
    assert [r[0] for r in df.select(money_to_bigint("v")).collect()] == [
        1200000, 120000, 25000, None, None, None, None, None, None]
    assert [r[0] for r in df.select(digits_to_int("v")).collect()] == [
        None, None, 25000, None, None, None, None, None, None]
    acres = _one_col(spark, ["0.17", "5", ".5", "5.", ".", "1.2.3", "", "a1", None])
    assert [r[0] for r in acres.select(unsigned_decimal_to_double("v")).collect()] == [
        0.17, 5.0, 0.5, 5.0, None, None, None, None, None]


def test_whole_days_between_drops_fractions(spark):
    df = spark.createDataFrame(
        [(datetime(2021, 1, 1), datetime(2021, 1, 4, 23, 0)),
         (datetime(2021, 1, 1), datetime(2021, 1, 1)),
         (datetime(2021, 1, 3), datetime(2021, 1, 1, 12, 0))],
        "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [3, 0, -1]


def test_expressions_stay_in_the_jvm(spark):
    df = _one_col(spark, ["March 5, 2015"]).select(month_name_date("v"), null_tokens("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
