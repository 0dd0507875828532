"""Fields of CSV records bind by position, and numbers hold digits only."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelwash.functions.numbers import digits_to_int, money_to_bigint, unsigned_decimal_to_double
from panelwash.sources.upload_lines import BIGINT_PATTERN, DOUBLE_PATTERN, split_fields


def test_empty_fields_keep_their_place(spark):
    # Made-up records.
    records = {",a,b": ["", "a", "b"], ",,": ["", "", ""], "a": ["a"], "a,": ["a", ""],
               '"x, ""y""\n",,1': ['"x, ""y""\n"', "", "1"], ',"q"': ["", '"q"']}
    df = spark.createDataFrame([(r,) for r in records], "record string")
    got = {r["record"]: r["fields"] for r in df.withColumn("fields", split_fields(F.col("record"))).collect()}
    assert got == records


def test_numbers_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("$5\n",), ("5",)], "t string")
    rows = df.select(money_to_bigint("t"), digits_to_int("t"), unsigned_decimal_to_double("t"),
                     F.col("t").rlike(BIGINT_PATTERN), F.col("t").rlike(DOUBLE_PATTERN)).collect()
    assert tuple(rows[0]) == (None, None, None, False, False)
    assert tuple(rows[1]) == (5, 5, 5.0, True, True)
