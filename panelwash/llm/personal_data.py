"""Personal data in texts: e-mail and IP addresses, card and phone numbers, access tokens.

Written rules find the standard forms. A character tagger (bidirectional LSTM
with CRF transitions, see ``tagger``) adds other ways of writing them, such as
phone numbers without a country code, and access tokens: long runs of letters and
digits that a text assigns to a name. It learns from labelled spans that are
made from templates of real-world formats, in a few seconds on the driver.

Every kind that is looked for holds a digit or an ``@``, so the tagger only reads the stretches of
text around those characters, in overlapping windows. The spans that all
windows of a text propose are reconciled together: those without overlap that
most windows support win. Spans of the rules always stay, and an added span
must pass the checks of its kind (digits, parts, check digit).

Defined results: a NULL or empty text has no spans; positions are code points,
the end exclusive; spans of different kinds from the rules may overlap. Repeated rows
are read like any others. A very long text is read whole, in windows.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.llm.tagger import Tagger, character_classes, labelled_runs
from panelwash.sources.tables import read_table

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "token")

# Starting only at the first digit of a run and never giving digits back gives the
# same matches as trying every start, in linear time.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
UNSPACED = re.compile(r"\S+")
TOKEN = re.compile(r"[A-Za-z0-9_-]*+")
TOKEN_LENGTH = 20
# Characters before a token that a window must show.
TOKEN_CONTEXT = 4
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
TOKEN_CHARACTERS = LOCAL_CHARACTERS - frozenset(".%+") | {"-"}

WINDOW = 64
STRIDE = 32
MARGIN = 24
TRAINING_WINDOWS = 3000
TRAINING_STEPS = 240
# Windows tagged at once.
TAGGED_TOGETHER = 2048

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """The check that a match of each kind must pass."""
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                                       for p in parts)
    if kind == "card":
        digits = _digits(text)
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    if kind == "token":
        return len(text) >= TOKEN_LENGTH and bool(_digits(text)) and any(c.isalpha() for c in text)
    return "@" in text[1:-1]


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the written rules: by kind, leftmost first, without overlap within a kind."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if domain and start < at:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return spans


def _filled(rng: random.Random, template: str) -> str:
    """Replace 9 by any digit, 1 by a digit that isn't 0, a by a lower-case letter."""
    swap = {"9": "0123456789", "1": "123456789", "a": "abcdefghijklmnopqrstuvwxyz"}
    return "".join(rng.choice(swap[c]) if c in swap else c for c in template)


# Formats of each kind, and of other things with digits. They are made up for training.
FORMATS = {
    "email": ("aaaa@aaaaa.aaa", "aaa.aaaaaa@aaaa.aa", "a_aaaa99@aaaaaa.aaa", "aa.99@aaaa9.aaaaaaa.aaa",
              "aaa-aaa+aa@aaaa.aa.aa", "aaaaa@aaaaaaa"),
    "ip": ("19.99.199.1", "199.199.99.19", "1.1.9.9", "199.9.199.199"),
    "card": ("1999999999999999", "1999 9999 9999 9999", "1999-9999-9999-9999", "1999.9999.9999.9999",
             "1999 999999 99999"),
    "phone": ("+1 (999) 999-9999", "(999) 999-9999", "199-999-9999", "199.999.9999", "+19 999 9999999",
              "0199 9999999", "09 99 99 99 99", "0019 199 9999 999", "1 999 999 9999"),
    None: ("1.9", "9.9.9", "1999-09-19", "19/09/1999", "09:19:59", "$1,999.99", "19%", "1999", "#19999",
           "a9a99aa9aa99a9a9aaa9", "199999", "19,999", "1999-1999", "@aaaaa", "a = 19", "19.09.1999", "v1.19.9-9",
           "1999-09-19 09:19", "0.99999", "19 999 aa", "aa-9999-99"),
}


# How a text assigns an access token to a name, and what may follow; made up for training.
ASSIGNED = (('aaaaa = "', '"'), ('aaa_aaa = "', '"'), ('aaaaaa="', '"'), ('"aaaaaa": "', '"'), ("aaaa = '", "'"), ("aaa_aaaaa=", ""), ("aaaaaa: ", ""))


def training_windows(count: int = TRAINING_WINDOWS, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Labelled windows: invented words around filled-in formats."""
    rng = random.Random(seed)
    classes, labels = np.zeros((count, WINDOW), np.uint8), np.zeros((count, WINDOW), np.uint8)
    for row in range(count):
        text, marks = "", []
        while len(text) < 2 * WINDOW:
            kind = rng.choice([*FORMATS, "token", "checksum", "word", "word", "word"])
            if kind == "word":
                part = _filled(rng, "a" * rng.randint(1, 10))
                part = rng.choice((part, part, part.capitalize(), part.upper()))
            elif kind in ("token", "checksum"):
                # The same characters are harmless where nothing assigns them to a name.
                name, close = rng.choice(ASSIGNED) if kind == "token" else ("", "")
                text += _filled(rng, name)
                marks += [0] * len(name)
                part = _filled(rng, "".join(rng.choice("99999aaaa") for _ in range(rng.randint(TOKEN_LENGTH, 48))))
            else:
                part = _filled(rng, rng.choice(FORMATS[kind]))
            mark = 2 * KINDS.index(kind) + 1 if kind in KINDS else 0
            marks += [mark, *[mark + 1 if mark else 0] * (len(part) - 1)]
            after = rng.choice((" ", " ", " ", " ", ", ", ". ", "\n", "### ", ": "))
            if kind == "token":
                after = close + after
            text += part + after
            marks += [0] * len(after)
        start = rng.randint(0, WINDOW)
        classes[row] = character_classes(text)[start:start + WINDOW]
        labels[row] = marks[start:start + WINDOW]
    return classes, labels


@cache
def trained_tagger() -> Tagger:
    """The tagger, trained once per process."""
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.train(*training_windows(), steps=TRAINING_STEPS)
    return tagger


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows over every stretch of text near a digit or ``@``."""
    starts: list[int] = []
    for sign in SIGN.finditer(text):
        at = sign.start()
        if not starts or at + MARGIN >= starts[-1] + WINDOW:
            first = max(0, at - WINDOW + MARGIN)
            if starts and first <= starts[-1] + STRIDE:
                starts.append(starts[-1] + STRIDE)
            else:
                starts += [first, first + STRIDE]
    return starts


def reconciled(proposals: Counter) -> list[tuple[int, int, int]]:
    """The (start, end, kind) spans without overlap that have the most votes in total."""
    spans = sorted(proposals, key=lambda s: (s[1], s[0], s[2]))
    ends = [s[1] for s in spans]
    best: list[tuple[int, int]] = [(0, -1)]
    for i, span in enumerate(spans):
        before = bisect_right(ends, span[0], hi=i)
        # Among equal votes the longer spans win.
        taken = best[before][0] + proposals[span] * 1000 + span[1] - span[0]
        best.append((taken, before) if taken > best[i][0] else (best[i][0], -1))
    chosen, i = [], len(spans)
    while i:
        if best[i][1] >= 0:
            chosen.append(spans[i - 1])
            i = best[i][1]
        else:
            i -= 1
    return chosen[::-1]


def whole_token(text: str, start: int, end: int) -> tuple[int, int]:
    """The run of token characters around a piece of it."""
    while start and text[start - 1] in TOKEN_CHARACTERS:
        start -= 1
    return start, max(end, TOKEN.match(text, start).end())


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """The spans that the tagger finds in each text."""
    windows, places = [], []
    for i, text in enumerate(texts):
        for start in window_starts(text):
            piece = character_classes(text[start:start + WINDOW])
            if len(piece):
                windows.append(np.pad(piece, (0, WINDOW - len(piece)), constant_values=15))
                places.append((i, start))
    proposals: list[Counter] = [Counter() for _ in texts]
    secret, known = KINDS.index("token"), (-1, 0, 0)
    for first in range(0, len(windows), TAGGED_TOGETHER):
        paths = tagger.tag(np.stack(windows[first:first + TAGGED_TOGETHER]))
        for row in np.flatnonzero((paths % 2 == 1).any(axis=1)):
            i, start = places[first + row]
            for a, b, kind in labelled_runs(paths[row]):
                if kind == secret:
                    # A token may be longer than a window, and only what stands before it tells it from a
                    # checksum: a window that shows its beginning speaks for the whole.
                    if not (known[0] == i and known[1] <= start + a < known[2]):
                        known = (i, *whole_token(texts[i], start + a, min(start + b, len(texts[i]))))
                    if known[1] == start + a and (a >= TOKEN_CONTEXT or not start):
                        proposals[i][*known[1:], kind] += 1
                    continue
                # A span at the edge of its window may go on outside; the next window sees it whole.
                if (a or not start) and (b < WINDOW or start + b >= len(texts[i])) and start + b <= len(texts[i]):
                    proposals[i][start + a, start + b, kind] += 1
    return [[(KINDS[k], a, b) for a, b, k in reconciled(own)] for own in proposals]


def added_spans(text: str, found: list[tuple[str, int, int]], rules: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The tagged spans that pass the check of their kind and touch no span of the rules.

    Where neighbouring numbers were tagged as one that fails the check, each of them counts."""
    found = [part for kind, a, b in found for part in (
        [(kind, a, b)] if is_valid(kind, text[a:b]) else [(kind, a + m.start(), a + m.end()) for m in UNSPACED.finditer(text[a:b])])]
    return [s for s in found if is_valid(s[0], text[s[1]:s[2]]) and not any(s[1] < b and a < s[2] for _, a, b in rules)]


def _find(batches: Iterator[pa.RecordBatch], tagger: Tagger) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        near = [i for i, text in enumerate(texts) if SIGN.search(text)]
        rules: list[list] = [[] for _ in texts]
        added: list[list] = [[] for _ in texts]
        for i, found in zip(near, tagged_spans([texts[i] for i in near], tagger)):
            rules[i] = rule_spans(texts[i])
            added[i] = added_spans(texts[i], found, rules[i])
        columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans], kind)
                   for spans in (rules, added)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                         names=[*batch.schema.names, "rule_spans", "added_spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       keep_text: bool = False) -> DataFrame:
    """Per document the spans that the rules find and those that the tagger adds."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(partial(_find, tagger=trained_tagger()),
                             f"id bigint, text string, rule_spans {SPANS}, added_spans {SPANS}")
    return (found if keep_text else found.drop("text")).withColumnRenamed("id", id_col)


def _redact(batches: Iterator[pa.RecordBatch], tagger: Tagger, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index(text_col)
        texts = batch.column(place).to_pylist()
        near = [i for i, text in enumerate(texts) if text and SIGN.search(text)]
        for i, added in zip(near, tagged_spans([texts[i] for i in near], tagger)):
            text, end, parts = texts[i], 0, []
            rules = rule_spans(text)
            for kind, a, b in sorted([*rules, *added_spans(text, added, rules)], key=lambda s: (s[1], -s[2])):
                if b > end:
                    # Where spans overlap, the first name stands for both.
                    parts += [text[end:a], f"[{kind}]"] if a >= end else []
                    end = b
            texts[i] = "".join([*parts, text[end:]])
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same table with every span in the texts replaced by its kind in brackets."""
    return docs.mapInArrow(partial(_redact, tagger=trained_tagger(), text_col=text_col), docs.schema)


def _of_kind(spans, kind: str):
    return F.filter(spans, lambda span: span["kind"] == kind)


def _spans_text(spans):
    """``kind:start:end`` of each span, by kind as in KINDS and then by start, comma-joined."""
    by_kind = [F.array_sort(F.transform(_of_kind(spans, kind),
                                        lambda s: F.struct(s["start"], s["end"], s["kind"])))
               for kind in KINDS]
    return F.array_join(F.transform(F.concat(*by_kind), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of all documents: counts of the standard forms, their digest, and all spans."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    counts = [F.size(_of_kind("rule_spans", kind)).cast("bigint").alias(f"n_{kind}")
              for kind in RULE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_spans_text(F.col("rule_spans")), 256).alias("base_sha256"),
        _spans_text(F.concat("rule_spans", "added_spans")).alias("spans"))
