"""Arithmetic that stays NULL-safe under ANSI mode and rounds exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL or zero divisor.

    ``try_divide`` never raises, so the expression is safe with ANSI mode on.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Unrounded percentage ``numerator / denominator * 100`` (NULL on a zero divisor)."""
    return ratio(numerator, denominator) * F.lit(100.0)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """Percentage of two integer columns rounded half away from zero to ``places``.

    Computed in exact integer (decimal) arithmetic: ``q = (2|a|*100*10^p + |b|) div
    (2|b|)`` is the rounded magnitude, so rounding applies to the exact quotient
    rather than to a binary double (201/20000*100 gives 1.01, not 1.0). The result
    is ``sign * q / 10^p`` as a double; NULL for a NULL operand or a zero divisor.
    """
    a = _col(numerator).cast("decimal(38,0)")
    b = _col(denominator).cast("decimal(38,0)")
    two_scale = F.lit(2 * 100 * 10**places).cast("decimal(38,0)")
    num = F.abs(a) * two_scale + F.abs(b)
    den = F.abs(b) * F.lit(2).cast("decimal(38,0)")
    magnitude = F.try_divide(num - num % den, den)
    return F.signum(a) * F.signum(b) * magnitude.cast("double") / F.lit(float(10**places))


def _strip_money(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), r"[$,]", "")


def digits_to_bigint(c: ColumnOrName) -> Column:
    """Text of one or more ASCII digits as a bigint; NULL for anything else or an overflow."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def money_to_bigint(c: ColumnOrName) -> Column:
    """Money text such as ``$1,200,000``: drop every ``$`` and ``,`` then read digits as bigint."""
    return digits_to_bigint(_strip_money(c))


def digits_to_int(c: ColumnOrName) -> Column:
    """Text of ASCII digits only as an int; NULL otherwise (no trimming, no sign)."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def unsigned_decimal_to_double(c: ColumnOrName) -> Column:
    """Digits with at most one ``.`` (``0.17``, ``5``, ``.5``) as a double; NULL otherwise."""
    text = _col(c)
    ok = text.rlike(r"^[0-9]*\.?[0-9]*\z") & text.rlike(r"[0-9]")
    return F.when(ok, text.try_cast("double"))
