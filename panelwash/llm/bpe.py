"""Encoding texts with a published BPE vocabulary, and decoding the ids again.

The words of a task that it has not seen before are merged together: an index
maps each pair of neighbouring symbols to all its positions, the pairs that the
vocabulary can merge are taken in ascending rank, all positions of a pair merge
at once, and the neighbours' entries are updated. A merged symbol only occurs
in later ranks, so one ascending sweep gives each word the same pieces as
merging it alone. Texts are then put together from their words' ids.

The vocabulary file is the JSON of a word-end BPE: normalised to NFC and lower
case, split at white space, word ends marked. Its special strings become their
own ids wherever they occur.

Defined results: a NULL or empty text, and one of white space only, has no
tokens and decodes to an empty text; bytes without a symbol are left out.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.llm.words import row_slices
from panelwash.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
# Chunks of text whose ids a task keeps for reuse.
KEPT_CHUNKS = 1_000_000
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 4_000_000

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# The control characters 1C to 1F split Python strings but are not white space to the vocabulary.
SPACES = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
ODD_SPACES = regex.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it is visible in
    Latin-1, else the next one from code point 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Vocabulary:
    """Symbols, merge ranks and special strings of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        ids = model["vocab"]
        end = model["end_of_word_suffix"]
        self.symbols = [b""] * (1 + max([*ids.values(), *(t["id"] for t in content["added_tokens"])]))
        for symbol, number in ids.items():
            self.symbols[number] = symbol
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        for symbol, number in self.special.items():
            self.symbols[number] = symbol
        # What a pair of ids merges to, and how early.
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.inner = [ids.get(s, -1) for s in byte_symbols()]
        self.last = [ids.get(s + end, -1) for s in byte_symbols()]
        self.special_pattern = regex.compile("|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")

    def merge_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        symbols: list[int] = []
        starts = []
        for word in words:
            data = word.encode("utf-8", "surrogatepass")
            starts.append(len(symbols))
            symbols.extend(s for s in (*[self.inner[b] for b in data[:-1]], self.last[data[-1]]) if s >= 0)
            symbols.append(-1)
        # Neighbours by position; -1 in ``symbols`` marks the end of a word or a merged-away place.
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        merges = self.merges
        positions: dict[tuple[int, int], list[int]] = {}
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            if pair in merges:
                positions.setdefault(pair, []).append(i)
        active = [(merges[pair][0], pair) for pair in positions]
        heapq.heapify(active)
        while active:
            _, pair = heapq.heappop(active)
            merged = merges[pair][1]
            left, right = pair
            found = positions.pop(pair)
            found.sort()
            for i in found:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue
                symbols[i], symbols[j] = merged, -1
                k = after[i] = after[j]
                before[k] = i
                h = before[i]
                for at, new in ((h, (symbols[h], merged)), (i, (merged, symbols[k]))):
                    if new in merges and at >= 0:
                        if new not in positions:
                            positions[new] = []
                            heapq.heappush(active, (merges[new][0], new))
                        positions[new].append(at)
        return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(starts, [*starts[1:], len(symbols)])]


@cache
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Encoder:
    """Encodes texts to ids, little-endian 32-bit each, keeping the ids of frequent chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.kept: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        """Add the ids of chunks between white space to ``kept``."""
        special = self.vocabulary.special_pattern
        pieces: dict[str, list[str | int]] = {}
        for chunk in chunks:
            parts: list[str | int] = []
            at = 0
            for found in special.finditer(chunk) if "<" in chunk else ():
                parts += self._words(chunk[at:found.start()])
                parts.append(self.vocabulary.special[found[0]])
                at = found.end()
            pieces[chunk] = parts + self._words(chunk[at:])
        words = list({p for parts in pieces.values() for p in parts if isinstance(p, str)})
        ids = dict(zip(words, self.vocabulary.merge_words(words)))
        for chunk, parts in pieces.items():
            flat = [i for p in parts for i in (ids[p] if isinstance(p, str) else (p,))]
            self.kept[chunk] = np.array(flat, "<u4").tobytes()

    @staticmethod
    def _words(text: str) -> list[str]:
        # Python gives a capital sigma at the end of a word another lower case than elsewhere.
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        chunks = [[] if not t else SPACES.split(t) if ODD_SPACES.search(t) else t.split() for t in texts]
        new = set().union(*chunks).difference(self.kept)
        if len(self.kept) + len(new) > KEPT_CHUNKS:
            self.kept.clear()
            new = set().union(*chunks)
        self._learn(new)
        ids = self.kept.__getitem__
        return [b"".join(map(ids, own)) for own in chunks]


def _groups(texts: list[str | None]) -> Iterator[slice]:
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= GROUP_CHARS or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, held = i + 1, 0


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(_vocabulary(path))
    for part in (part for batch in batches for part in row_slices(batch)):
        texts = part.column("text").to_pylist()
        for group in _groups(texts):
            yield pa.RecordBatch.from_arrays(
                [part.column("id")[group], pa.array(encoder.encode(texts[group]), pa.binary())],
                names=["id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    symbols = _vocabulary(path).symbols
    for batch in batches:
        first = 0
        ids = batch.column("ids").to_pylist()
        # Decoded texts are several times as long as their ids, so a batch goes out in parts.
        for last in range(256, len(ids) + 256, 256):
            texts = [" ".join(map(symbols.__getitem__, np.frombuffer(own or b"", "<u4").tolist()))
                     for own in ids[first:last]]
            part = batch.slice(first, len(texts))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=[*part.schema.names, "decoded"])
            first = last


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its token ``ids``, as little-endian unsigned 32-bit integers.

    The vocabulary file must be readable at ``vocabulary_path`` on every machine.
    Only id and text are read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    encoded = texts.mapInArrow(partial(_encode, path=vocabulary_path), "id bigint, ids binary")
    return encoded.withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, vocabulary_path: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the symbols of ``ids`` with a space between them."""
    tokens = tokens.select(F.col(id_col).alias("id"), "ids")
    decoded = tokens.mapInArrow(partial(_decode, path=vocabulary_path),
                                "id bigint, ids binary, decoded string")
    return decoded.withColumnRenamed("id", id_col)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    path = default_vocabulary()
    tokens = encode_texts(read_table(spark, source_dir, "documents"), path)
    return decode_ids(tokens, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
