"""Benchmark passages in documents, by winnowed fingerprints and exact extension.

A document word is hit when it lies in a run of ``RUN_WORDS`` consecutive words
that also occurs in a benchmark item; an item with fewer words counts as one
run. The steps, all in Spark's own functions:

1. Winnowing: hash every run of ``GRAM_WORDS`` words and keep the smallest hash
   of each ``RUN_WORDS``-word stretch. Two texts that share such a stretch keep
   the same hash for it, so no shared run is missed.
2. Join the kept hashes of documents and items. Each match gives an alignment:
   where in the document the item would start.
3. Extend: compare the words of the document and the item along each alignment
   and keep the runs that are equal.

Items shorter than a run have no winnowed hash; their whole word sequence is
hashed and looked up at every document position instead.

Words are runs of digits, letters and all non-ASCII characters, with A-Z in
lower case. Defined results: NULL and empty texts have no words and are never
hit; items without words are ignored; a repeated item counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.sources.tables import fresh_location, read_table, write_table

RUN_WORDS = 13
GRAM_WORDS = 5
# A document is contaminated when at least one word in so many is hit.
WORDS_PER_HIT = 20
# Low bits of a fingerprint that hold its position; the high bits hold the hash.
POSITION_BITS = 28

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _fingerprints(texts: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_words``, word ``hashes`` and the winnowed ``prints``."""
    low = (1 << POSITION_BITS) - 1
    window = RUN_WORDS - GRAM_WORDS + 1
    # Each step names its input at least twice, so that Spark computes it once per row.
    return (
        texts.withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
        .withColumn("grams", F.expr(f"""CASE WHEN size(hashes) >= {RUN_WORDS} THEN
            transform(sequence(0, size(hashes) - {GRAM_WORDS}),
                      i -> (xxhash64(slice(hashes, i + 1, {GRAM_WORDS})) & {~low}L) | i) END"""))
        .withColumn("prints", F.expr(f"""CASE WHEN size(grams) >= {window} THEN array_distinct(
            transform(sequence(1, size(grams) - {window - 1}), i -> array_min(slice(grams, i, {window})))) END"""))
        .drop("words", "grams")
    )


def _exploded(prints: DataFrame, key: str) -> DataFrame:
    """One row per winnowed fingerprint: its hash and where it starts."""
    rows = prints.select(key, F.explode("prints").alias("print"))
    return rows.select(key, F.shiftright("print", POSITION_BITS).alias("gram"),
                       F.col("print").bitwiseAND((1 << POSITION_BITS) - 1).alias(f"{key}_at"))


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document ``n_words``, the ``hit_words`` positions (ascending) and the ``items`` that occur in it."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    words = items.select(F.col(item_col).alias("item"), text_words(F.col(item_text_col)).alias("words")).where(
        "size(words) > 0 AND item IS NOT NULL").distinct()
    words = write_table(words, fresh_location(spark, "benchmark_words"))
    item_prints = _fingerprints(words)
    short = sorted(row[0] for row in words.select(F.size("words")).where(F.size("words") < RUN_WORDS).distinct().collect())

    doc_prints = _fingerprints(texts.select("doc", text_words(F.col("text")).alias("words")))
    doc_prints = write_table(doc_prints if short else doc_prints.drop("hashes"), fresh_location(spark, "document_prints"))

    matches = [_exploded(doc_prints, "doc").join(_exploded(item_prints, "item"), "gram").select(
        "doc", "item", (F.col("doc_at") - F.col("item_at")).cast("int").alias("start"))]
    for length in short:
        runs = doc_prints.where(F.size("hashes") >= length).select("doc", F.posexplode(F.expr(
            f"transform(sequence(1, size(hashes) - {length - 1}), i -> xxhash64(slice(hashes, i, {length})))")
        ).alias("start", "gram"))
        whole = item_prints.where(F.col("n_words") == length).select("item", F.xxhash64("hashes").alias("gram"))
        matches.append(runs.join(whole, "gram").select("doc", "item", "start"))
    found = reduce(DataFrame.union, matches).distinct().groupBy("doc").agg(
        F.collect_list(F.struct("item", "start")).alias("found"))

    # Only the stretch that an item would cover leaves the document's row.
    longest = words.agg(F.max(F.size("words"))).first()[0] or 0
    aligned = (
        texts.join(found, "doc").select("doc", "found", text_words(F.col("text")).alias("words"))
        .select("doc", F.explode(F.expr(f"""transform(found, f -> struct(
            f.item AS item, f.start AS start,
            slice(words, greatest(f.start, 0) + 1, {longest} + least(f.start, 0)) AS own))""")).alias("a"))
        .select("doc", "a.*")
    )
    equal = aligned.join(words, "item").withColumn("skip", F.greatest(-F.col("start"), F.lit(0))).withColumn(
        "run", F.least(F.size("words"), F.lit(RUN_WORDS))).withColumn(
        "places", F.least(F.size("own"), F.size("words") - F.col("skip")) - F.col("run"))
    hits = equal.where("places >= 0").select("doc", "item", F.expr("""array_distinct(flatten(transform(
        filter(sequence(0, places), i -> slice(own, i + 1, run) = slice(words, i + skip + 1, run)),
        i -> sequence(start + skip + i, start + skip + i + run - 1))))""").alias("hit")).where("size(hit) > 0")
    per_doc = hits.groupBy("doc").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("hit_words"),
                                      F.array_sort(F.collect_set("item")).alias("items"))
    return (
        doc_prints.select("doc", "n_words").join(per_doc, "doc", "left")
        .select(F.col("doc").alias(id_col), "n_words",
                F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
                F.coalesce("items", F.array().cast(per_doc.schema["items"].dataType)).alias("items"))
    )


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether the hit words are a large enough share of the document."""
    return (n_hit > 0) & (n_hit * WORDS_PER_HIT >= n_words)


def run_benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat a benchmark item, the items, and whether it is contaminated."""
    hits = benchmark_hits(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("bigint")
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), n_hit).alias("contaminated"))
