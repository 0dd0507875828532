"""Properties of the cleaning expressions on generated text, and session settings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelwash.functions import collated, null_tokens, recode
from panelwash.session import recommended_settings

# Text drawn from the values the cleaning steps care about plus arbitrary text.
TEXT = st.one_of(st.none(), st.sampled_from(["", "null", "NULL", "Null", " null", "Y", "n", "No"]),
                 st.text(max_size=6))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_null_tokens_and_recode_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(null_tokens("v").alias("v"))
    twice = once.select(null_tokens("v").alias("v"))
    assert once.collect() == twice.collect()
    for raw, got in zip(values, [r["v"] for r in once.collect()]):
        if raw is not None and raw.lower() not in ("", "null"):
            assert got == raw
    coded = df.select(recode("v", {"Y": "Yes", "N": "No"}).alias("v"))
    assert coded.collect() == coded.select(recode("v", {"Y": "Yes", "N": "No"}).alias("v")).collect()
    assert not {"Y", "y", "N", "n"} & {r["v"] for r in coded.collect()}


def test_collated_grouping_ignores_case(spark):
    df = spark.createDataFrame([("Oceania",), ("oceania",), ("Asia",)], "c string")
    groups = df.groupBy(collated("c").alias("c")).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sorted(r["n"] for r in groups) == [1, 2]


def test_recommended_settings_scale_with_input():
    small = recommended_settings(1 << 30)
    large = recommended_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
