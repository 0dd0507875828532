"""Date parsing and calendar arithmetic on date and timestamp_ntz columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# English month names written in full, as sale dates spell them.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# Whole text: full month name (any case), one space, one or two day digits,
# a comma, one space and a four-digit year.
MONTH_NAME_DATE_PATTERN = (
    "^(?i)(" + "|".join(MONTH_NAMES) + ") [0-9]{1,2}, [0-9]{4}\\z"
)

MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name_date(c: ColumnOrName) -> Column:
    """Parse ``March 5, 2015`` (any case, day with one or two digits) into a date.

    The shape is checked with a regular expression first, so padded, abbreviated
    or ISO text gives NULL; ``try_to_date`` then rejects impossible days such as
    ``February 30, 2015``. Never raises, also with ANSI mode on.
    """
    text = _col(c)
    return F.when(text.rlike(MONTH_NAME_DATE_PATTERN), F.try_to_date(text, "MMMM d, yyyy"))


def calendar_day(c: ColumnOrName) -> Column:
    """Days since 1970-01-01 of a date or timestamp_ntz column (its calendar day)."""
    return F.datediff(_col(c).cast("date"), F.lit("1970-01-01").cast("date"))


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end`` (timestamp_ntz), fractions dropped, as bigint."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - micros % day) / day).cast("bigint")
