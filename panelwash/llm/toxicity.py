"""Toxicity of texts from a chain of linear classifiers.

The categories are predicted one after the other. Each is a logistic model
over the presence of telling words and word beginnings (a beginning stands for
all endings of a word, also those never seen in a labelled text), and every later
model also sees the probabilities that the earlier ones gave. While learning, those come from
models fitted on other folds, so a later model sees them as wrong as they will
be on new texts.

Learning reads a bounded random sample of the labelled texts; scoring reads
every word of every text, in numpy arrays inside Spark tasks.

Defined results: a NULL or empty text has no words and gets the probability of
a text without telling words; labels that are NULL or whose text is NULL are
not learned from; with no labels, or only one class, the probability is the
share of positive labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwash.llm.words import WordBlock, letters, text_blocks
from panelwash.sources.tables import read_table

# Learning uses about this many labelled texts and this many words or beginnings.
SAMPLE_TEXTS = 12_000
TELLING_WORDS = 512
# Lengths of the word beginnings, in characters.
BEGINNINGS = (4, 5)
FOLDS = 5
# Strength of the pull of every weight to zero.
SHRINKAGE = 0.1
NEWTON_STEPS = 12


@dataclass
class ToxicityChain:
    """Hashes of the telling words, ascending, and per category its weights: one for
    each word, one for each earlier category's probability, and the intercept."""

    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]


def _block_words(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts the hashes of all words and their beginnings, and where each text's begin."""
    for first, last in text_blocks(texts):
        block = WordBlock(texts[first:last], letters())
        hashes = np.stack([block.hashes(size) for size in (None, *BEGINNINGS)], axis=1)
        yield hashes.ravel(), block.bounds * hashes.shape[1]


def _text_words(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The distinct hashes of the words and word beginnings of each text."""
    for hashes, bounds in _block_words(texts):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_text_words(batch.column("text").to_pylist()))
        place = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        words = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        rows = batch.drop_columns(["text"]).take(pa.array(place))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(words)], names=[*rows.schema.names, "word"])


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the last one the intercept, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    pull = np.full(len(w), SHRINKAGE)
    pull[-1] = 1e-6
    for _ in range(NEWTON_STEPS):
        p = _probability(x @ w)
        slope = x.T @ (p - y) + pull * np.append(w[:-1], 0)
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(pull), slope)
    return w


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Weights per column of ``labels``; later ones see out-of-fold probabilities of earlier ones."""
    weights, fold = [], np.arange(len(x)) % FOLDS
    for k in range(labels.shape[1]):
        y = labels[:, k]
        if len(y) == 0 or y.min() == y.max():
            share = y.mean() if len(y) else 0.0
            w = np.zeros(x.shape[1] + 1)
            w[-1] = 30 if share == 1 else -30
            guessed = np.full(len(y), share)
        else:
            w = _fit(x, y)
            guessed = np.zeros(len(y))
            for i in range(FOLDS):
                own = fold == i
                v = _fit(x[~own], y[~own])
                guessed[own] = _probability(x[own] @ v[:-1] + v[-1])
        weights.append(w)
        x = np.column_stack([x, guessed])
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
                   text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> ToxicityChain:
    """Learn a chain over the 0/1 columns ``categories`` of ``labels``, in that order.

    At most about ``sample_texts`` random labelled texts are read, and the driver
    holds one row per such text and telling word.
    """
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(f"y{i}")
                                                       for i, c in enumerate(categories)]).dropna()
    share = min(1.0, sample_texts / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded by its parameter, so every task can hold its ids.
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "text IS NOT NULL").join(F.broadcast(known), "id")
    fields = [*[f for f in chosen.schema.fields if f.name != "text"], T.StructField("word", T.LongType())]
    rows = chosen.mapInArrow(_word_rows, T.StructType(fields))

    # Telling words occur in a much larger share of the texts of one class than of the other.
    sums = [F.sum(f"y{i}").alias(f"y{i}") for i in range(len(categories))]
    whole = chosen.agg(F.count("*").alias("n"), *sums).first()
    counts = rows.groupBy("word").agg(F.count("*").alias("n"), *sums)
    rate = [F.abs((F.col(f"y{i}") + 0.1) / (whole[f"y{i}"] + 1.0)
                  - (F.col("n") - F.col(f"y{i}") + 0.1) / (whole["n"] - whole[f"y{i}"] + 1.0))
            / F.sqrt(F.col("n") / F.lit(max(whole["n"], 1)) + 0.01)
            for i in range(len(categories))] if whole["n"] else [F.lit(0.0)]
    best = counts.orderBy(F.desc(F.greatest(*rate) if len(rate) > 1 else rate[0]), "word").limit(TELLING_WORDS)
    words = np.sort(best.select("word").toArrow()["word"].to_numpy().view(np.uint64))

    # One row per text, with the places of its telling words.
    sampled = chosen.mapInArrow(partial(_features, words=words), T.StructType(
        [*fields[:-1], T.StructField("places", T.ArrayType(T.IntegerType()))])).toArrow().to_pylist()
    sampled.sort(key=lambda row: row["id"])
    x, y = np.zeros((len(sampled), len(words))), np.zeros((len(sampled), len(categories)))
    for i, row in enumerate(sampled):
        x[i, row["places"]] = 1
        y[i] = [row[f"y{k}"] for k in range(len(categories))]
    return ToxicityChain(list(categories), words, fit_chain(x, y))


def _places(texts: Sequence[str | None], words: np.ndarray) -> Iterator[np.ndarray]:
    """Which of ``words`` each text has, as distinct places in that array."""
    maybe = np.zeros(1 << 16, bool)
    maybe[words >> np.uint64(48)] = True
    for hashes, starts in _block_words(texts):
        likely = np.flatnonzero(maybe[hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(words, hashes[likely]), max(len(words) - 1, 0))
        hit = words[place] == hashes[likely] if len(words) else np.zeros(0, bool)
        found, bounds = place[hit], np.searchsorted(likely[hit], starts)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(found[a:b])


def _features(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [p.tolist() for p in _places(batch.column("text").to_pylist(), words)]
        rest = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(places, pa.list_(pa.int32()))],
                                         names=[*rest.schema.names, "places"])


def _score(batches: Iterator[pa.RecordBatch], chain: ToxicityChain) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        given = np.zeros((batch.num_rows, len(chain.categories)))
        for i, places in enumerate(_places(batch.column("text").to_pylist(), chain.words)):
            for k, w in enumerate(chain.weights):
                logit = w[places].sum() + w[len(chain.words):-1] @ given[i, :k] + w[-1]
                given[i, k] = _probability(logit)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c) for c in given.T]],
                                         names=["id", *[f"p_{c}" for c in chain.categories]])


def score_toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document the probability ``p_<category>`` of each category. Only id and text are read."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    columns = ", ".join(["id bigint", *[f"`p_{c}` double" for c in chain.categories]])
    return texts.mapInArrow(partial(_score, chain=chain), columns).withColumnRenamed("id", id_col)


def run_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is of low quality and that it is toxic, and the verdict."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = learn_toxicity(docs, labels, ["low_quality", "toxic"])
    return score_toxicity(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)
