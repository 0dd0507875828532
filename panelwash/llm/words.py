"""Character and word arrays over blocks of documents.

Python tasks that look at every word of a corpus work on numpy arrays instead
of Python strings: a block of texts becomes one array of code points, words
are runs of allowed code points, and each word gets a 64-bit hash from prefix
sums, so the cost per character is a few array passes. Blocks hold about
``BLOCK_CHARS`` characters; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

BLOCK_CHARS = 1 << 19
SLICE_ROWS = 1000
CODE_POINTS = 0x110000
# Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each unsigned 64-bit value."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _codes() -> np.ndarray:
    """A random-looking number per code point; A-Z share those of a-z."""
    table = mixed(np.arange(1, CODE_POINTS + 1, dtype=np.uint64) * np.uint64(BASE))
    table[65:91] = table[97:123]
    return table


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers 0.. of ``base`` modulo 2**64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_CHARS + 4096), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def text_blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of ``texts`` with about ``limit`` characters each."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if held and held + size > limit:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(texts):
        yield first, len(texts)


def row_slices(batch: pa.RecordBatch, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batch in parts of ``rows`` rows, so that few texts are Python strings at a time."""
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


class WordBlock:
    """The words of some texts: ``starts`` and ``ends`` are positions in ``chars``,
    and the words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str | None], is_word: np.ndarray):
        joined = "\n".join(["", *[text or "" for text in texts], ""])
        self.chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter((len(text) + 1 if text else 1 for text in texts), np.int64, len(texts))
        # Position of the first character of each text, and of the end of the last.
        self.offsets = np.concatenate(([1], 1 + np.cumsum(lengths)))
        inside = is_word[self.chars]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @cached_property
    def _sums(self) -> np.ndarray:
        size = len(self.chars)
        return np.cumsum(_codes()[self.chars] * _power_table(BASE, size)[:size], dtype=np.uint64)

    def hashes(self, first: int | None = None) -> np.ndarray:
        """A hash of each word, or of its ``first`` characters, the same for equal words
        once A-Z are lower-cased."""
        ends = self.ends if first is None else np.minimum(self.ends, self.starts + first)
        words = self._sums[ends - 1] - self._sums[self.starts - 1]
        return mixed(words * _power_table(BASE_INVERSE, len(self.chars))[self.starts])


@cache
def space_separated() -> np.ndarray:
    """Which code points are in words that only ASCII white space separates."""
    table = np.ones(CODE_POINTS, bool)
    table[[32, *range(9, 14)]] = False
    return table


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, ascending; fewer words make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        runs = runs * np.uint64(BASE) + words[j:j + len(runs)]
    return np.unique(mixed(runs))


@cache
def letters() -> np.ndarray:
    """Which code points are letters of any script."""
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)


@cache
def lower_case() -> np.ndarray:
    """The lower-case code point of each code point that has a single one."""
    folded = (chr(c).lower() for c in range(CODE_POINTS))
    return np.fromiter((ord(t) if len(t) == 1 else c for c, t in enumerate(folded)), np.uint32, CODE_POINTS)
