"""Stages of the corpus pipeline on documents without an id or with a repeated one."""

import random

import corpus_pipeline
from panelwash.sources.tables import own_locations


def test_stages_keep_documents_whose_ids_are_missing_or_repeated(spark, tmp_path):
    rng = random.Random(6)
    # Made-up texts of random words.
    a, b, c, d, item = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, d), (None, d), (None, a), (2, item), (None, item), (3, "12 ?")]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in rows], "doc_id bigint, text string, lang string")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)

    known = corpus_pipeline.keep_known_language(spark, docs, str(tmp_path))
    assert found(known) == sorted(rows[:-1], key=str)
    single = corpus_pipeline.keep_one_of_each(spark, known, str(tmp_path))
    assert found(single) == sorted([(1, a), (2, b), (2, c), (None, d), (2, item)], key=str)
    worked_with = set(corpus_pipeline._left)
    clean = corpus_pipeline.drop_contaminated(spark, known, str(tmp_path))
    assert worked_with and not worked_with & own_locations()
    assert found(clean) == sorted(rows[:7], key=str)


def test_a_table_may_have_columns_that_the_stages_use(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c d e f", "x", 5), (2, "A b c d e f", "y", 6)], "doc_id bigint, text string, ROW_ID string, row_id_ int")
    got = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [(1, "a b c d e f", "x", 5)]
