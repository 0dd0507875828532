"""Language of every text and of the spans of mixed-language texts.

Learning counts character trigrams per language over a bounded random sample
of labelled texts, inside Spark tasks, and notes which scripts each language
uses. Labelling scores each word under the languages that use its script and
finds the best sequence of languages over the words of the text (Viterbi), in
which every switch costs a penalty, so single odd words do not start a span.
The language of a text is the one that covers most of its letters.

Defined results: a NULL text and a text without letters get ``und``, score 0
and no spans; a word in a script that no learned language uses may take any of
them; with nothing to learn from, every text gets ``und``; ties between
languages go to the first in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.llm.words import CODE_POINTS, WordBlock, letters, lower_case, row_slices, text_blocks
from panelwash.sources.tables import read_table

UNDETERMINED = "und"
TRIGRAM_BITS = 16
# Learning reads about this many texts per language.
TEXTS_PER_LANGUAGE = 3000
# What a change of language between two words costs, in natural logarithms.
SWITCH_PENALTY = 12.0
# A language uses a script that makes up at least this share of its words.
SCRIPT_SHARE = 0.01
# Word scores held at once, over all languages.
HELD_SCORES = 4_000_000
# Texts that are labelled together at most.
LABELLED_ROWS = 2000

# First code point of each range of one script; 0 stands for all other scripts.
SCRIPT_STARTS = (
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})

RESULT = "id bigint, language string, score double, spans array<struct<start:int,end:int,language:string>>"


@dataclass
class LanguageModel:
    """``trigrams[k, l]`` is the log probability of trigram ``k`` in ``languages[l]``;
    ``scripts[s, l]`` is 0 where the language uses the script and a large cost elsewhere."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


@cache
def _scripts() -> np.ndarray:
    table = np.full(CODE_POINTS, SCRIPTS.index("other"), np.uint8)
    for start, name in SCRIPT_STARTS:
        table[start:] = SCRIPTS.index(name)
    return table


def _trigrams(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """The trigram number of every letter, in order, and each word's first entry in it.

    A trigram is a letter with its neighbours; outside the word those count as spaces.
    """
    inside = letters()[block.chars]
    folded = np.where(inside, lower_case()[block.chars], np.uint32(32))
    keys = folded * np.uint32(0x9E3779B1)
    keys[1:] += folded[:-1] * np.uint32(0x85EBCA77)
    keys[:-1] += folded[1:] * np.uint32(0xC2B2AE3D)
    keys ^= keys >> np.uint32(15)
    keys *= np.uint32(0x2C1B3C6D)
    first = np.concatenate(([0], np.cumsum(block.ends - block.starts)))[:-1]
    return (keys >> np.uint32(32 - TRIGRAM_BITS))[inside], first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language; scripts are counted after the trigrams."""
    size = (1 << TRIGRAM_BITS) + len(SCRIPTS)
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
        for name in set(names):
            own = [t for t, n in zip(texts, names) if n == name]
            held = counts.setdefault(name, np.zeros(size, np.int64))
            for first, last in text_blocks(own):
                block = WordBlock(own[first:last], letters())
                held[:1 << TRIGRAM_BITS] += np.bincount(_trigrams(block)[0], minlength=1 << TRIGRAM_BITS)
                held[1 << TRIGRAM_BITS:] += np.bincount(_scripts()[block.chars[block.starts]], minlength=len(SCRIPTS))
    for name, held in counts.items():
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(held[seen])],
            names=["lang", "feature", "n"])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``texts_per_language`` random texts of each language.

    The counts that reach the driver have one row per language and trigram
    number, whatever the size of the table.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    size = 1 << TRIGRAM_BITS
    if not languages:
        return LanguageModel([], np.zeros((size, 0), np.float32), np.zeros((len(SCRIPTS), 0), np.float32))
    share = F.create_map(*[F.lit(x) for name in languages
                           for x in (name, min(1.0, texts_per_language / sizes[name]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rows = (
        chosen.mapInArrow(_count, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((size + len(SCRIPTS), len(languages)))
    columns = np.searchsorted(languages, rows["lang"].to_pylist()) if rows.num_rows else []
    counts[rows["feature"].to_numpy(), columns] = rows["n"].to_numpy()
    grams = counts[:size] + 0.5
    used = counts[size:] >= SCRIPT_SHARE * np.maximum(counts[size:].sum(axis=0), 1)
    used[~used.any(axis=1)] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.where(used, 0, -1e6).astype(np.float32))


def best_languages(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word: texts ``i`` has the rows ``bounds[i]:bounds[i + 1]``.

    All texts advance together, one word per step, longest text first, so a step
    handles the texts that still have words.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts = bounds[:-1][order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    source = np.zeros(scores.shape, np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    for t in range(longest):
        m = active[t]
        held, rows = best[:m], starts[:m] + t
        if t:
            top = held.argmax(axis=1)
            switched = held[np.arange(m), top][:, None] - penalty
            source[rows] = np.where(switched > held, top[:, None], own)
            np.maximum(held, switched, out=held)
        held += scores[rows]
    path = np.zeros(len(scores), np.uint16)
    state = best.argmax(axis=1).astype(np.uint16)
    for t in range(longest - 1, -1, -1):
        m = active[t]
        rows = starts[:m] + t
        path[rows] = state[:m]
        if t:
            state[:m] = source[rows, state[:m]]
    return path


def _label(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float, spans: bool = True) -> Iterator[pa.RecordBatch]:
    for batch in (part for batch in batches for part in row_slices(batch, LABELLED_ROWS)):
        ids, texts = batch.column("id"), batch.column("text").to_pylist()
        first, held, scores, words, bounds = 0, 0, [], [], [0]
        for start, end in text_blocks(texts):
            block = WordBlock(texts[start:end], letters())
            if len(block.starts) and model.languages:
                keys, at = _trigrams(block)
                scores.append(np.add.reduceat(model.trigrams[keys], at, axis=0)
                              + model.scripts[_scripts()[block.chars[block.starts]]])
                texts_of = np.repeat(np.arange(end - start), np.diff(block.bounds))
                words.append(np.stack([block.starts, block.ends]) - block.offsets[texts_of])
            bounds.extend(held + block.bounds[1:] if model.languages else [0] * (end - start))
            held = bounds[-1]
            if held * len(model.languages) >= HELD_SCORES or end == len(texts):
                yield _labelled(ids.slice(first, end - first), scores, words, np.array(bounds), model, penalty, spans)
                first, held, scores, words, bounds = end, 0, [], [], [0]


def _labelled(ids, scores, words, bounds, model: LanguageModel, penalty: float, with_spans: bool) -> pa.RecordBatch:
    names, shares, spans = [], [], []
    if scores:
        path = best_languages(np.concatenate(scores), bounds, penalty)
        starts, ends = np.concatenate(words, axis=1)
        sizes = ends - starts
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if a == b:
            names.append(UNDETERMINED)
            shares.append(0.0)
            spans.append([])
            continue
        own = path[a:b]
        covered = np.bincount(own, sizes[a:b], len(model.languages))
        names.append(model.languages[covered.argmax()])
        shares.append(float(covered.max() / covered.sum()))
        if not with_spans:
            spans.append(None)
            continue
        cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), b - a]
        spans.append([{"start": int(starts[a + i]), "end": int(ends[a + j - 1]), "language": model.languages[own[i]]}
                      for i, j in zip(cuts, cuts[1:])])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())]))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kind)],
        names=["id", "language", "score", "spans"])


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per document its ``language``, the share of its letters in it (``score``) and the
    ``spans`` of one language each, as code point positions. Only id and text are read."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(partial(_label, model=model, penalty=penalty), RESULT).withColumnRenamed("id", id_col)


def _set_language(batches: Iterator[pa.RecordBatch], text_col: str, into: str, model: LanguageModel,
                  penalty: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch.column(text_col)], names=["id", "text"])
            found = pa.concat_arrays([part["language"] for part in _label(iter([texts]), model, penalty, spans=False)])
            yield pa.RecordBatch.from_arrays(
                [found if name == into else batch.column(name) for name in batch.schema.names], names=batch.schema.names)


def set_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "lang",
                 penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The rows of ``docs`` with the language of the text in column ``into``; no id is needed."""
    columns = docs.columns if into in docs.columns else [*docs.columns, into]
    docs = docs.withColumn(into, F.lit(None).cast("string")).select(columns)
    return docs.mapInArrow(partial(_set_language, text_col=text_col, into=into, model=model, penalty=penalty), docs.schema)


def held_out(id_col: str = "doc_id"):
    """Documents that learning leaves out, a fixed quarter by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, source_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return label_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "spans")
