"""Column expressions built only from Spark's built-in functions."""

from panelwash.functions.numbers import (
    digits_to_bigint,
    digits_to_int,
    money_to_bigint,
    percent,
    ratio,
    rounded_percent,
    unsigned_decimal_to_double,
)
from panelwash.functions.text import (
    address_key,
    collated,
    equals_ignore_case,
    is_null_token,
    like_ignore_case,
    not_in_ignore_case,
    null_tokens,
    recode,
)
from panelwash.functions.dates import (
    calendar_day,
    month_name_date,
    month_start,
    whole_days_between,
)

__all__ = [
    "address_key",
    "calendar_day",
    "collated",
    "digits_to_bigint",
    "digits_to_int",
    "equals_ignore_case",
    "is_null_token",
    "like_ignore_case",
    "money_to_bigint",
    "month_name_date",
    "month_start",
    "not_in_ignore_case",
    "null_tokens",
    "percent",
    "ratio",
    "recode",
    "rounded_percent",
    "unsigned_decimal_to_double",
    "whole_days_between",
]
