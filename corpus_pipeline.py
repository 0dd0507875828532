"""Turns raw documents into token ids for training, one stage after the other.

Every stage takes ``(spark, docs, source_dir)``, works on all documents that the
stage before it kept, and returns a table with the same columns; the last one
returns token ids. ``run`` writes each stage's result as Parquet and reads it
back as the next one's input, so a lost executor repeats one stage at most.

While a stage works it writes tables of its own. Its result may still read them, so they
are removed when the next stage starts: by then the result has been written.

Every row counts as a document of its own, also one whose ``doc_id`` is NULL or
occurs again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.llm.bpe import default_vocabulary, encode_texts
from panelwash.llm.columns import unused_name
from panelwash.llm.decontamination import benchmark_hits, is_contaminated
from panelwash.llm.language_id import UNDETERMINED, learn_languages, set_language
from panelwash.llm.near_duplicates import near_duplicate_groups
from panelwash.llm.personal_data import redact_personal_data
from panelwash.operators.numbering import number_rows
from panelwash.sources.tables import fresh_location, own_locations, read_table, remove_own_table, write_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Tables that the last stage worked with.
_left: set[str] = set()


def tidy(stage: Stage) -> Stage:
    """Let ``stage`` first remove what the stage before it left."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        for location in _left & own_locations():
            remove_own_table(spark, location)
        _left.clear()
        before = own_locations()
        result = stage(spark, docs, source_dir)
        _left.update(own_locations() - before)
        return result
    return run_stage


@tidy
def keep_known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the others get the language found."""
    return set_language(docs, learn_languages(docs)).where(F.col("lang") != UNDETERMINED)


@tidy
def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    number = unused_name(docs, "row_id")
    rows = number_rows(docs, [F.asc_nulls_last("doc_id"), F.xxhash64("text")], number)
    groups = near_duplicate_groups(rows, number)
    kept = groups.where(F.col(number) == F.col("component_id")).select(number)
    return rows.join(kept, number, "left_semi").select(docs.columns)


@tidy
def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    number = unused_name(docs, "row_id")
    rows = write_table(docs.withColumn(number, F.monotonically_increasing_id()), fresh_location(spark, "numbered_documents"))
    hits = benchmark_hits(rows, read_table(spark, source_dir, "benchmark"), number)
    bad = hits.where(is_contaminated(F.col("n_words"), F.size("hit_words"))).select(number)
    return rows.join(bad, number, "left_anti").select(docs.columns)


@tidy
def redact(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


@tidy
def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, default_vocabulary())


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, source_dir), fresh_location(spark, f"corpus_{name}"))
    return docs
