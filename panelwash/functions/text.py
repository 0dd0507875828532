"""Text predicates and rewrites.

Spark compares strings byte by byte. The analyses compare names with literals
ignoring case, so those comparisons fold case explicitly; keys used for joins,
grouping and sorting stay exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Values that stand for a missing field in staged text: the empty string and
# the word null in any letter case.
DEFAULT_NULL_TOKENS = ("", "null")

_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_ignore_case(c: ColumnOrName, value: str) -> Column:
    """``c = value`` ignoring letter case only; spaces and accents still count."""
    return F.lower(_col(c)) == F.lit(value.lower())


def like_ignore_case(c: ColumnOrName, pattern: str) -> Column:
    """SQL ``LIKE`` (``%`` any text, ``_`` one character) ignoring letter case."""
    return _col(c).ilike(pattern)


def not_in_ignore_case(c: ColumnOrName, values: Iterable[str]) -> Column:
    """True when ``c`` equals none of ``values`` ignoring case; NULL for a NULL ``c``.

    Used in a filter, a NULL operand therefore drops the row, as ``NOT IN`` does.
    """
    return ~F.lower(_col(c)).isin([v.lower() for v in values])


def is_null_token(c: ColumnOrName, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """True when the whole value equals one of ``tokens`` ignoring case (no trimming)."""
    return F.lower(_col(c)).isin([t.lower() for t in tokens])


def null_tokens(c: ColumnOrName, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """The value, or NULL when it is one of the null tokens (``''``, ``null``, ``NULL``...)."""
    col = _col(c)
    return F.when(~is_null_token(col, tokens), col)


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map values equal (ignoring case) to a key of ``mapping``; pass the rest through."""
    col = _col(c)
    expr = None
    for source, target in mapping.items():
        cond = F.lower(col) == F.lit(source.lower())
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return col if expr is None else expr.otherwise(col)


def address_key(c: ColumnOrName) -> Column:
    """Normalised address for matching: ASCII letters upper-cased, runs of spaces
    collapsed to one, leading and trailing spaces removed."""
    upper = F.translate(_col(c), _LOWER_ASCII, _UPPER_ASCII)
    return F.trim(F.regexp_replace(upper, " +", " "))


def collated(c: ColumnOrName, collation: str = "UTF8_LCASE") -> Column:
    """The text under ``collation``, so that ``=``, grouping and joins on it follow
    that collation (``UTF8_LCASE`` ignores case; ``UNICODE_CI_AI`` also accents)."""
    return F.collate(_col(c), collation)
